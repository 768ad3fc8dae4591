"""Chat formatting: conversations in many layouts become one training format.

A record is a JSON object that holds one or more turns in some layout: a list of messages, a
prompt with its response, an instruction with input and output.  The nested field paths of a
record are hashed, and the hash selects a declarative mapping to (role, text) turns.  Turns
are then marked by a template.  Control strings inside texts are escaped, so that no text can
start or end a turn, and the mask of the loss covers the assistant's texts.

One formatted row holds one turn; a conversation's rows, in order, make up its text.  So a
conversation of any length is written and read in constant memory.
"""

from __future__ import annotations

import json
import re
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepline.session import run_dir


class Layout(NamedTuple):
    """Where a layout keeps its turns: ``each`` is the list that holds them ('' for the record
    itself).  A turn is a role, or '@' and the field of the role, and the fields of its text,
    joined by an empty line where they hold something.  ``roles`` gives roles common names."""

    each: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    roles: dict[str, str] = {}


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Layout("", (("@role", ("content",)),)),
    Layout("messages", (("@role", ("content",)),)),
    Layout("messages", (("@role", ("content[].text",)),)),
    Layout("conversations", (("@from", ("value",)),), SPEAKERS),
    Layout("", (("user", ("prompt",)),)),
    Layout("", (("assistant", ("response",)),)),
    Layout("", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("", (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("", (("user", ("instruction", "input")),)),
    Layout("", (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("", (("user", ("instruction", "input")), ("assistant", ("output",)))),
)

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Control strings of common chat templates.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# A control string is broken by a backslash after its first character; one that already has
# backslashes there gets one more.
BREAKABLE = r"([<\[])(\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"
BROKEN = re.compile(BREAKABLE.replace(r"(\\*)", r"\\(\\*)"))


def layout_fields(layout: Layout) -> frozenset[str]:
    """The nested field paths that records of a layout have."""
    prefix = f"{layout.each}[]." if layout.each else ""
    roles = [role[1:] for role, _ in layout.turns if role[0] == "@"]
    return frozenset(prefix + f for f in roles + [f for _, texts in layout.turns for f in texts])


def nested_fields(value, path: str = "") -> set[str]:
    """Field paths of a JSON value; [] stands for the members of a list."""
    if isinstance(value, dict):
        return set().union(*(nested_fields(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(nested_fields(v, path + "[]") for v in value))
    return {path}


def fingerprint(fields) -> int:
    return int.from_bytes(sha256("\n".join(sorted(fields)).encode(errors="replace")).digest()[:7])


def field_text(value, path: str) -> str:
    """The text at ``path``; the texts of a list's members follow each other."""
    name, _, rest = path.partition("[].")
    value = value.get(name)
    if rest:
        return "".join(field_text(v, rest) for v in value or ())
    if value is None:
        return ""
    # Single surrogates, which JSON can express, are no characters.
    return (value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)).encode(errors="replace").decode()


def layout_turns(record: dict, layout: Layout) -> list[dict]:
    out = []
    for part in (record[layout.each] if layout.each else [record]):
        for role, fields in layout.turns:
            name = field_text(part, role[1:]) if role[0] == "@" else role
            texts = [t for t in (field_text(part, f) for f in fields) if t]
            out.append({"role": layout.roles.get(name, name), "text": "\n\n".join(texts)})
    return out


def read_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` (conv_id, turn, record) with ``layout``, the hash of the record's field
    paths, and ``turns``, its (role, text) pairs in order.

    Fields that no layout names do not count.  Records that are NULL, no JSON object or of
    an unknown layout have NULL turns.
    """
    named = frozenset().union(*map(layout_fields, layouts))
    mappings = {fingerprint(layout_fields(layout)): layout for layout in layouts}
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def converted(batches):
        for batch in batches:
            hashes, found = [], []
            for text in batch["record"].to_pylist():
                try:
                    record = json.loads(text or "null")
                    known = fingerprint(nested_fields(record) & named) if isinstance(record, dict) else None
                except (ValueError, RecursionError):
                    known = None
                hashes.append(known)
                found.append(layout_turns(record, mappings[known]) if known in mappings else None)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], pa.array(hashes, pa.int64()), pa.array(found, turns)],
                                             ["conv_id", "turn", "layout", "turns"])

    kinds = [records.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    return (records.select("conv_id", "turn", "record")
            .mapInArrow(converted, f"conv_id {kinds[0]}, turn {kinds[1]}, layout long, turns array<struct<role:string,text:string>>"))


def format_turns(read: DataFrame) -> DataFrame:
    """Formatted rows (conv_id, turn, place, text, loss_start, loss_chars) of records as
    ``read_records`` returns them.  The loss covers ``loss_chars`` characters from
    ``loss_start`` on; other turns have none."""
    escaped = lambda text: F.regexp_replace(text, BREAKABLE, r"$1\\$2$3")
    # A role takes one line.
    role = F.replace(F.replace(escaped(F.col("t.role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, text = F.concat(F.lit(START), role, F.lit(MIDDLE)), escaped(F.col("t.text"))
    return (read.select("conv_id", "turn", F.posexplode("turns").alias("place", "t"))
            .select("conv_id", "turn", "place", F.concat(head, text, F.lit(END)).alias("text"), F.length(head).alias("loss_start"),
                    F.when(F.col("t.role") == "assistant", F.length(text)).otherwise(F.lit(0)).alias("loss_chars")))


def unescape(text: str) -> str:
    return BROKEN.sub(r"\1\2\3", text)


def parse_turn(text: str) -> tuple[str, str]:
    """(role, text) of a formatted turn."""
    role, _, body = text[len(START):-len(END)].partition(MIDDLE)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(role), unescape(body)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their rows.

    Rows: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of the texts under the loss), formatted_chars.  Turns are in
    the order of turn (NULL last) and place, equal ones by their text.  Rows stream through in
    that order, so a conversation's length does not matter.
    """
    def digests(batches):
        current, state = None, None

        def row():
            n, turns, chars, loss, length = state
            return [current, n, turns.hexdigest(), chars, loss.hexdigest(), length]

        for batch in batches:
            done = []
            for conv_id, text, start, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss_start", "loss_chars"))):
                if state is None or conv_id != current:
                    if state:
                        done.append(row())
                    current, state = conv_id, [0, sha256(), 0, sha256(), 0]
                role, said = parse_turn(text)
                learnt = unescape(text[start:start + chars])
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(text)
            if done:
                yield batch_of(done)
        if state:
            yield batch_of([row()])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "place", "text")
            .select("conv_id", "text", "loss_start", "loss_chars").mapInArrow(digests, schema))


def format_conversations(records: DataFrame) -> DataFrame:
    """Format all conversations of ``records`` (conv_id, turn, record), write them, and return
    their digests as read back (see ``conversation_digests``).

    Repeated records are turns of their own; NULL texts and roles are empty.  Conversations
    whose records are all unreadable, and empty tables, give no rows.
    """
    path = run_dir(records.sparkSession, "chat")
    format_turns(read_records(records)).write.option("compression", "zstd").parquet(f"{path}/formatted")
    return conversation_digests(records.sparkSession.read.parquet(f"{path}/formatted"))
