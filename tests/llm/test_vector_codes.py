"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from math import floor

import numpy as np
import pytest

from prepline.llm.vector_codes import PARTS, decode_vectors, embedding_codes, encode_vectors, hilbert_keys


def nearest(part, book):
    far = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return far.index(min(far)), min(far)


def plain(rows, width):
    """{vec_id: (code, error)}, counted, and the codebooks."""
    kept = [(i, [floor(4096 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(PARTS)]) for i, v in kept]
    books = [[v[p] for _, v in sorted(cut)[:16]] for p in range(PARTS)]
    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v in cut:
                groups[nearest(v[p], book)[0]].append(v[p])
            for e, members in groups.items():
                book[e] = [sum(column) // len(members) for column in zip(*members)]
    out = Counter()
    for i, v in cut:
        found = [nearest(v[p], books[p]) for p in range(PARTS)]
        out[i, "".join(f"{c:02x}" for c, _ in found), sum(e for _, e in found)] += 1
    return out, books


@pytest.mark.parametrize("width, count", [(1, 5), (2, 700), (8, 300)])
def test_equals_plain_arithmetic(spark, width, count):
    rng = random.Random(width)
    centres = [[rng.uniform(-1, 1) for _ in range(width * PARTS)] for _ in range(9)]
    near = lambda: [float(np.float32(x + rng.choice((0, 0.01, 0.2)) * rng.gauss(0, 1))) for x in rng.choice(centres)]
    rows = [(i, near(), rng.choice((None, 1, 2))) for i in range(count)]
    rows += [(10**6 + i, rows[0][1], 3) for i in range(100)] + [(-1, None, 1), (-2, [None] * width * PARTS, 1), (-3, [float("nan")] * width * PARTS, 1),
                                                               (-4, [float("inf")] * width * PARTS, None)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<float>, label int, code string, rows int").repartition(3)
    codes, books = encode_vectors(df)
    expected, plain_books = plain(rows, width)
    assert Counter((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == expected
    assert books.tolist() == plain_books
    back = decode_vectors(codes, books).orderBy("vec_id").first()
    code = bytes.fromhex(back["code"])
    assert back["embedding"] == [x / 4096 for p in range(PARTS) for x in plain_books[p][code[p]]]


def test_tables_of_odd_rows(spark, odd):
    rows = embedding_codes(spark, odd).collect()
    source = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    expected, books = plain([tuple(r[c] for c in ("vec_id", "embedding", "label")) for r in source], 8)
    assert Counter((r["vec_id"], r["code"], r["error"]) for r in rows) == expected
    labels = {r["vec_id"]: r["label"] for r in source}
    totals = Counter()
    for r in rows:
        totals[labels[r["vec_id"]]] += r["error"]
    assert all(r["label_error"] == totals[labels[r["vec_id"]]] for r in rows)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in rows} == {digest}


def test_empty_huge_and_short_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = encode_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0
    codes, _ = encode_vectors(spark.createDataFrame([(None, [], None), (1, [1.0], 1), (1, [3e38] * 17, 1), (2, [-3e38] * 17, 1)], schema))
    assert {r["error"] for r in codes.collect()} == {0}


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    grid = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    # A coarse curve: one cell of the grid per key.
    walk = grid[np.argsort(hilbert_keys(grid))]
    assert len(np.unique(hilbert_keys(grid))) == 512
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
