"""The Merkle manifest against a plain statement of its trees."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from prepline.llm import manifest
from prepline.llm.manifest import addresses, dataset_proofs, row_digest, tree_size, verify_copies

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"


def climb(nodes):
    """The root over ``nodes``, and per node its siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for k, leaves in enumerate(members):
            start = k // 8 * 8
            for leaf in leaves:
                proofs[leaf].append((nodes[start:k], nodes[k + 1:start + 8]))
        members = [sum(members[i:i + 8], []) for i in runs]
        nodes = [H(*nodes[i:i + 8]) for i in runs]
    return nodes[0], proofs


def plain(rows):
    leaf = lambda r, text: H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)])
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0], leaf(r, r[1]), leaf(r, r[5])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        members = sorted(groups[g], key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
        trees.append((members, *climb([m[1] for m in members])))
    root, tops = climb([t[1] for t in trees])
    out = Counter()
    for (members, subroot, proofs), top in zip(trees, tops):
        for (doc_id, digest, node), proof in zip(members, proofs):
            for before, after in proof + top:
                node = H(*before, node, *after)
            out[doc_id, digest, subroot, root, H(*[s for run in proof + top for side in run for s in side]), node, node == root] += 1
    return out


def document(i, rng, lang):
    text = rng.choice((None, "", "Grüße " * i, "TEXT", "text"))
    return i, text, lang, rng.choice((None, "a", "b")), rng.choice((None, i)), text.lower() if text and i % 3 == 0 else text


def test_equals_plain_trees(spark):
    rng = random.Random(1)
    rows = [document(i, rng, lang) for lang, n in ((None, 1), ("", 2), ("de", 8), ("é", 9), ("en", 700), ("z", 65)) for i in range(n)]
    rows += [(None, "x", "en", None, None, "X")] + rows[40:45]
    rng.shuffle(rows)
    found = verify_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), "copy")
    assert Counter(map(tuple, found.collect())) == plain(rows)


def test_trees_of_several_tables(spark, monkeypatch):
    # Small subtrees, so that few rows already need three tables of them.
    monkeypatch.setattr(manifest, "SUBTREE_LEVELS", 1)
    monkeypatch.setattr(manifest, "SUBTREE_BITS", 3)
    rng = random.Random(2)
    rows = [document(i, rng, f"l{lang}") for lang, n in enumerate([1, 8, 9, 64, 65, 513] + [2] * 70) for i in range(n)]
    found = verify_copies(spark.createDataFrame(rows, SCHEMA), "copy")
    assert Counter(map(tuple, found.collect())) == plain(rows)


def test_one_row_and_none(spark):
    rows = [(7, "one", "en", "s", 3, "one")]
    assert Counter(map(tuple, verify_copies(spark.createDataFrame(rows, SCHEMA), "copy").collect())) == plain(rows)
    assert verify_copies(spark.createDataFrame([], SCHEMA), "copy").count() == 0


def test_rows_keep_their_columns(spark):
    df = spark.range(20).select("id", F.lit("g").alias("group"), F.lit(1).alias("place"), F.lit("p").alias("proof"), F.lit("r").alias("row"))
    rows = dataset_proofs(df.withColumn("leaf", row_digest(F.col("id"))), F.col("group"), F.col("id"), F.col("leaf")).collect()
    assert {(r["row"]["id"], r["row"]["group"], r["row"]["place"], r["row"]["proof"], r["row"]["row"]) for r in rows} == {(i, "g", 1, "p", "r") for i in range(20)}
    assert all(r["leaf"] == r["row"]["leaf"] for r in rows)


def test_addresses_fill_the_tree():
    for levels in range(1, 6):
        places = np.concatenate([addresses(d, np.arange(8 ** d), levels) for d in range(levels)])
        assert sorted(places) == list(range(tree_size(levels)))
        assert addresses(0, np.array([0]), levels)[0] == 0
