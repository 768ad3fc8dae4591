"""SimHash groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from prepline.llm import simhash
from prepline.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    """values: node -> fingerprint."""
    root = {n: n for n in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "One", "two words", "ÀB ab Cd x\x0by"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(1, 300))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words).upper())
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, print string").repartition(3)
    got = simhash.group_documents(docs).collect()
    assert len(got) == len(rows) + 9
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 3)


def test_large_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    monkeypatch.setattr(simhash, "SAMPLED", 1)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(s, i) for i, s in enumerate(signed)], "print long, node long").repartition(4)
    for partitions in (2, 3):
        found = connected_components(simhash.near_links(frame, 3, partitions))
        root = {i: i for i in range(len(values))} | dict(found.collect())
        assert root == plain_groups(dict(enumerate(values)), 3)


def test_thresholds_take_the_cheapest_split():
    assert simhash.allocate_thresholds([[0, 5, 6, 90], [0, 1, 50, 99]], 1) == [1, 0]
    assert simhash.allocate_thresholds([[0, 5, 60, 61], [0, 1, 2, 3]], 1) == [-1, 2]


def test_components_of_a_long_path(spark):
    order = np.random.default_rng(3).permutation(200).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (901, 900), (5, 5)], "a long, b long")
    assert dict(connected_components(links).collect()) == {i: 0 for i in range(200)} | {900: 900, 901: 900}


def test_empty_table(spark):
    assert simhash.group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
