"""Record linkage against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
from difflib import SequenceMatcher

import pytest

from prepline.operators.linkage import link_records
from prepline.plans.quality import potential_duplicate_results

TOKENS = {"none", "na", "n/a", "null", "nan", ""}
SCHEMA = "id long, place string, name string, at timestamp_ntz, amount double"


def alike(a, b):
    same = a is b is None or a is not None and b is not None and (
        a == b or math.isfinite(a) and math.isfinite(b) and abs(a - b) <= 0.01 * max(abs(a), abs(b)) * (1 + 1e-9))
    return same


def all_pairs(rows):
    """{id: (group_id, group_size)} of linked (id, place, name, at, amount) rows."""
    rows = sorted({r[0]: r for r in rows if None not in r[1:4]}.values(), key=lambda r: (r[1], r[3]))
    rows = [(*r[:4], None if r[4] is None or math.isnan(r[4]) else r[4]) for r in rows]
    group = {r[0]: r[0] for r in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    known = {}
    for k, a in enumerate(rows):
        for b in rows[k + 1:]:
            if b[1] != a[1] or b[3] - a[3] > dt.timedelta(minutes=10):
                break
            pair = tuple(sorted((a[2], b[2]), key=str.encode))
            if pair not in known:
                known[pair] = SequenceMatcher(None, *pair, autojunk=False).ratio() >= 0.8
            if known[pair] and alike(a[4], b[4]):
                low, high = sorted((top(a[0]), top(b[0])))
                group[high] = low
    members = {}
    for i in group:
        members.setdefault(top(i), []).append(i)
    return {i: (g, len(ids)) for g, ids in members.items() if len(ids) > 1 for i in ids}


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    start, rows = dt.datetime(1969, 12, 31, 20), []
    special = [None, float("nan"), 0.0, -0.0, math.inf, -math.inf, 1e-310, -5.0, 5.0]
    for i in range(1500):
        amount = rng.choice(special) if rng.random() < 0.2 else rng.choice((1, -1)) * 2 * 0.99 ** rng.choice((rng.randint(0, 5), rng.uniform(0, 5)))
        at = start + dt.timedelta(minutes=rng.randint(0, 50) * 10) + rng.choice((0, 0, 1, -1)) * dt.timedelta(microseconds=rng.choice((1, 10**8, 3 * 10**8)))
        rows.append((i, rng.choice(("x", "y", None) if rng.random() < 0.1 else ("x", "y", "z")), rng.choice(("nitrate", "nitrite", "nitratee", "ph", "phh", "lead")),
                     None if rng.random() < 0.02 else at, amount))
    rows += rows[:20]
    found = link_records(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected = all_pairs(rows)
    assert {r["id"]: (r["group_id"], r["group_size"]) for r in found} == expected and len(found) == len(expected)
    assert 50 < len(expected) < 1480


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measurements(spark, sf001, odd, folder):
    def text(t):
        t = " ".join((t or "").split()).lower()
        return None if t in TOKENS else t

    data = odd if folder == "odd" else sf001
    m = spark.read.parquet(f"{data}/measurements.parquet").select("measurement_id", "site_code", "analyte", "sampled_at", "result").collect()
    found = {r["measurement_id"]: (r["group_id"], r["group_size"]) for r in potential_duplicate_results(spark, data).collect()}
    assert found == all_pairs([(r[0], text(r[1]), text(r[2]), r[3], r[4]) for r in m]) and found


def test_empty_table_and_one_large_group(spark):
    assert link_records(spark.createDataFrame([], SCHEMA)).count() == 0
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [(i, "x", "lead", noon + dt.timedelta(minutes=i % 500), 1.0) for i in range(5000)] + [(-1, "x", "zinc", noon, 1.0)]
    found = link_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5000 and {(r["group_id"], r["group_size"]) for r in found} == {(0, 5000)}
