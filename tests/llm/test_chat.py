"""Chat formatting: layouts, escaping and reading back.  All chat turns here are made up."""

from __future__ import annotations

import json
import random
from hashlib import sha256

from pyspark.sql import functions as F

from prepline.llm.chat import CONTROLS, format_conversations, format_turns, parse_turn, read_records

SCHEMA = "conv_id long, turn long, record string"

RECORDS = [
    ({"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": "a"}]}, [("system", "s"), ("user", "a")]),
    ({"id": 5, "messages": [{"content": [{"type": "text", "text": "x"}, {"type": "text", "text": "y"}], "role": "user"}]}, [("user", "xy")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}, [("user", "q"), ("assistant", "r")]),
    ({"instruction": "do", "input": "", "output": "done"}, [("user", "do"), ("assistant", "done")]),
    ({"instruction": "do", "input": "this", "output": None, "meta": {"n": 1}}, [("user", "do\n\nthis"), ("assistant", "")]),
    ({"response": "r", "prompt": "p"}, [("user", "p"), ("assistant", "r")]),
    ({"role": None, "content": 3}, [("", "3")]),
    ({"role": "to\nol\\n", "content": "\ud800"}, [("to\nol\\n", "?")]),
    ({"unknown": 1}, None), ([1], None), ({}, None), ({"messages": []}, None),
]


def test_layouts(spark):
    rows = [(i, 0, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)] + [(97, 0, None), (98, 0, "{"), (99, 0, "[" * 5000)]
    found = {r["conv_id"]: r["turns"] for r in read_records(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] and [tuple(t) for t in found[i]] for i in range(len(RECORDS))] == [turns for _, turns in RECORDS]
    assert found[97] is found[98] is found[99] is None


def test_texts_come_back(spark):
    rng = random.Random(3)
    pieces = [*CONTROLS, *(c[0] + "\\" + c[1:] for c in CONTROLS), "\\", "<", "[", "|", "s>", "\n", "é😀", "$1", "ok "]
    said = [[(rng.choice(("user", "assistant", "a\\b\nc", "</s>")), "".join(rng.choices(pieces, k=rng.randint(0, 12))))
             for _ in range(rng.randint(1, 6))] for _ in range(300)]
    said.append([("assistant", "long [INST] " * 200_000)])
    rows = [(i, turn, json.dumps({"role": r, "content": t})) for i, turns in enumerate(said) for turn, (r, t) in enumerate(turns)]
    records = spark.createDataFrame(rows, SCHEMA).orderBy(F.xxhash64("conv_id", "turn"))
    formatted = format_turns(read_records(records)).collect()
    assert len(formatted) == len(rows)
    for r in formatted:
        assert parse_turn(r["text"]) == said[r["conv_id"]][r["turn"]]
        assert not any(c in r["text"][len("<|im_start|>"):-len("<|im_end|>\n")] for c in CONTROLS)
    digests = {r["conv_id"]: r for r in format_conversations(records).collect()}
    assert len(digests) == len(said)
    for i, turns in enumerate(said):
        learnt = "".join(t for r, t in turns if r == "assistant")
        length = sum(len(r["text"]) for r in formatted if r["conv_id"] == i)
        assert tuple(digests[i])[1:] == (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                                         len(learnt), sha256(learnt.encode()).hexdigest(), length)


def test_missing_order_repeats_and_empty_table(spark):
    turn = json.dumps({"prompt": "p"})
    rows = [(None, None, json.dumps({"response": "last"})), (None, 1, turn), (None, 1, turn), (5, 0, None)]
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["conv_id"], r["n_turns"], r["turns_sha256"]) for r in found] == [
        (None, 3, sha256(b"user\np\nuser\np\nassistant\nlast\n").hexdigest())]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
