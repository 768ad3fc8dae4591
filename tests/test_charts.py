"""Chart data against plain grouping."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean, stdev

import pytest

from prepline.operators import charts
from prepline.plans.charts import dashboard_chart_data
from test_history import quantile


def plain(rows):
    """{(chart, x_text, x_number, colour, measure): value} of (lab, unit, analyte, depth, result)."""
    finite = lambda v: v is not None and math.isfinite(v)
    counts, boxes, lines, out = defaultdict(int), defaultdict(list), defaultdict(list), {}
    for lab, unit, analyte, depth, y in rows:
        counts[lab, unit] += 1
        if finite(y):
            boxes[analyte, unit].append(y)
            if finite(depth):
                lines[depth, analyte].append(y)
    every = [r[4] for r in rows if finite(r[4])]
    for (lab, unit), n in counts.items():
        out["histogram", lab, None, unit, "count"] = n
    for (analyte, unit), ys in boxes.items():
        q1, q2, q3 = (quantile(sorted(ys), p) for p in (0.25, 0.5, 0.75))
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = [y for y in ys if low <= y <= high or math.isclose(y, low, rel_tol=1e-9) or math.isclose(y, high, rel_tol=1e-9)]
        for measure, value in (("q1", q1), ("median", q2), ("q3", q3), ("lower_whisker", min(inside)), ("upper_whisker", max(inside))):
            out["box", analyte, None, unit, measure] = value
    for (depth, analyte), ys in lines.items():
        out["line", None, depth, analyte, "mean"] = mean(ys)
    for measure, k in (("mean", 0), ("upper", 3), ("lower", -3)):
        out["guide", None, None, None, measure] = mean(every) + k * stdev(every)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_equals_plain_grouping(spark, sf0001, odd, folder):
    data = odd if folder == "odd" else sf0001
    rows = spark.read.parquet(f"{data}/measurements.parquet").select("lab_name", "unit", "analyte", "depth_m", "result").collect()
    expected = plain([tuple(r) for r in rows])
    found = {tuple(r)[:5]: r["value"] for r in dashboard_chart_data(spark, data).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], v, rel_tol=1e-9, abs_tol=1e-9) for k, v in expected.items())
    assert sum(v for k, v in found.items() if k[0] == "histogram") == len(rows)


def test_chart_kinds_for_any_column(spark):
    rows = [("a", "u", 1.0, 2.0), ("a", None, 1.0, 4.0), ("b", "u", 2.0, None), (None, "u", None, 1.0), ("a", "u", 3.0, 6.0)]
    df = spark.createDataFrame(rows, "name string, unit string, depth double, y double")
    as_set = lambda frame: {tuple(r) for r in frame.collect()}
    assert as_set(charts.chart_data(df, "histogram", "name")) == {("a", 3), ("b", 1), (None, 1)}
    assert as_set(charts.chart_data(df, "histogram", "name", color="unit")) == {("a", "u", 2), ("a", None, 1), ("b", "u", 1), (None, "u", 1)}
    assert as_set(charts.chart_data(df, "line", "depth", "y")) == {(1.0, 2, 3.0), (3.0, 1, 6.0)}
    assert as_set(charts.chart_data(df, "line", "depth", "y", color="unit")) == {(1.0, "u", 1, 2.0), (1.0, None, 1, 4.0), (3.0, "u", 1, 6.0)}
    boxes = charts.chart_data(df, "box", "name", "y", color="unit").select("name", "unit", "n", "median")
    assert as_set(boxes) == {("a", "u", 2, 4.0), ("a", None, 1, 4.0), (None, "u", 1, 1.0)}
