"""Repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

from prepline.llm import passages, words
from prepline.llm.passages import WINDOW, without_repeats


def plain(rows):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k:k + WINDOW]) for _, w in texts for k in range(len(w) - WINDOW + 1))
    out = []
    for i, w in texts:
        gone = {k + j for k in range(len(w) - WINDOW + 1) if seen[tuple(w[k:k + WINDOW])] > 1 for j in range(WINDOW)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


def sample_rows():
    rng = random.Random(4)
    fresh = iter(range(10**6))
    passages = [[f"p{next(fresh)}é" for _ in range(n)] for n in (34, 35, 36, 50, 90, 200)]
    rows = [(1, None), (2, ""), (None, " \n\t"), (3, "one"), (4, "same " * 34), (5, "same " * 36), (6, "a b " * 40)]
    for i in range(10, 90):
        words = [f"u{next(fresh)}" for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            a = rng.choice((0, 0, rng.randrange(len(p))))
            b = rng.choice((len(p), len(p), rng.randrange(len(p))))
            words += p[a:b] + [f"u{next(fresh)}" for _ in range(rng.randint(0, 40))]
        rows.append((i, "\n".join(words)))
    rows += rows[:12] + [(11, rows[13][1]), (None, rows[14][1]), (8, "x y z " * 4000)]
    return rows


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, doc string, state int").repartition(5)
    assert sorted(map(tuple, without_repeats(docs).collect()), key=str) == plain(rows)


def test_equals_brute_force(spark):
    check(spark, sample_rows())


def test_colliding_hashes_remove_nothing(spark, monkeypatch):
    monkeypatch.setattr(passages, "window_hashes", lambda hashes, n: words.window_hashes(hashes, n) % 7)
    check(spark, sample_rows())


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
