"""The audited cleaning run against a replay row by row."""

from __future__ import annotations

import math

import pytest

from prepline.plans.history import cleaning_history
from prepline.plans.store import CommitLog


def quantile(values, p):
    at = p * (len(values) - 1)
    low, high = math.floor(at), math.ceil(at)
    return values[low] if low == high else values[low] * (high - at) + values[high] * (at - low)


def replay(rows):
    """The history and the cleaned values of ``rows`` (received_at, id, result, depth)."""
    rows = [(t, i, [None if v is None or math.isnan(v) else v for v in vs]) for t, i, *vs in sorted(rows, key=lambda r: r[:2])]
    history = []
    for number in (1, 2, 3):
        changed, affected, samples = 0, set(), []
        after = [list(vs) for _, _, vs in rows]
        for c, name in enumerate(("result", "depth_m")):
            present = sorted(vs[c] for _, _, vs in rows if vs[c] is not None)
            low, middle, high = (quantile(present, p) for p in (0.25, 0.5, 0.75)) if present else (None,) * 3
            taken = 0
            for k, (_, i, vs) in enumerate(rows):
                x = vs[c]
                if number == 1:
                    new = None if x is None else round(x * 100) / 100
                elif number == 2:
                    new = middle if x is None else x
                else:
                    new = x
                    if x is not None:
                        fences = low - 1.5 * (high - low), high + 1.5 * (high - low)
                        if x < fences[0] and not math.isclose(x, fences[0], rel_tol=1e-9):
                            new = fences[0]
                        elif x > fences[1] and not math.isclose(x, fences[1], rel_tol=1e-9):
                            new = fences[1]
                after[k][c] = new
                if new != x:
                    changed += 1
                    affected.add(k)
                    taken += 1
                    if taken <= 3:
                        samples.append((name, i, x, new))
        history.append((number, changed, len(affected), samples))
        rows = [(t, i, vs) for (t, i, _), vs in zip(rows, after)]
    return history, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_replay(spark, sf0001, odd, folder, tmp_path):
    data = odd if folder == "odd" else sf0001
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/measurements.parquet").select("received_at", "measurement_id", "result", "depth_m").collect()]
    expected, cleaned = replay(rows)
    found = cleaning_history(spark, data, f"{tmp_path}/out").orderBy("step_no").collect()
    assert [r["operation"] for r in found] == ["rounding", "missing_values", "outlier_handling"]
    for r, (number, changed, affected, samples) in zip(found, expected):
        assert (r["step_no"], r["values_changed"], r["rows_affected"]) == (number, changed, affected)
        assert [tuple(s)[:3] for s in r["samples"]] == [s[:3] for s in samples]
        assert [s["after"] for s in r["samples"]] == pytest.approx([s[3] for s in samples])
    stored = CommitLog(spark, f"{tmp_path}/out").read("cleaned").select("result", "depth_m").collect()
    for c in (0, 1):
        assert sorted(r[c] for r in stored) == pytest.approx(sorted(vs[c] for _, _, vs in cleaned))


def test_columns_without_values(spark, sf0001, tmp_path):
    empty = spark.read.parquet(f"{sf0001}/measurements.parquet").limit(5).selectExpr("* EXCEPT (result, depth_m)", "CAST(NULL AS DOUBLE) result", "CAST('NaN' AS DOUBLE) depth_m")
    empty.write.parquet(f"{tmp_path}/measurements.parquet")
    found = cleaning_history(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [(r["values_changed"], r["rows_affected"], r["samples"]) for r in found] == [(0, 0, [])] * 3
