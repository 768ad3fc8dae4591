"""Quality checks, filters, format correction and sketches checked against
brute-force pandas/Python versions of the rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from prepline.plans import profiling, quality
from prepline.sources.tables import read_table

STRINGS = ["site_code", "site_name", "lab_name", "analyte", "unit", "result_text", "sampled_on_text", "qualifier",
           "comments"]


@pytest.fixture(scope="module")
def m(spark, sf001):
    return read_table(spark, sf001, "measurements").toPandas()


def _vals(series):
    return [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in series]


def test_consistency_report_and_suggestions_agree(spark, sf001):
    cons = {r.column_name: r.issue_type for r in quality.column_consistency(spark, sf001).collect()}
    case = {r.column_name for r in quality.case_variation_check(spark, sf001).collect()}
    length = {r.column_name for r in quality.length_variation_check(spark, sf001).collect() if r.varies}
    for c, issue in cons.items():
        if c in case:
            assert issue == "case_variation"
        elif c in length:
            assert issue == "length_variation"
    report = {r.column_name: r for r in quality.data_quality_report(spark, sf001).collect()}
    for c, r in report.items():
        flags = [r.high_missing, r.type_issue, r.consistency_issue, r.typo_issue, r.high_outliers]
        assert r.issue_count == sum(flags)
        assert r.critical == (r.high_missing or r.consistency_issue)
        assert r.issue_type == cons[c]
    sugg = quality.cleaning_suggestions(spark, sf001).orderBy("rank").collect()
    order = {"high": 1, "medium": 2, "low": 3}
    assert [r.rank for r in sugg] == list(range(1, len(sugg) + 1))
    assert [order[r.priority] for r in sugg] == sorted(order[r.priority] for r in sugg)


def test_sketches(spark, sf001, m):
    q = profiling.approx_column_quantiles(spark, sf001).collect()
    for r in q:
        vals = sorted(v for v in m[r.column_name] if v is not None and not (isinstance(v, float) and math.isnan(v)))
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.p * n)
        lo = sum(1 for v in vals if v < r.value) + 1
        hi = sum(1 for v in vals if v <= r.value)
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r.column_name, r.p)
    for r in profiling.approx_distinct_counts(spark, sf001).collect():
        col = m[r.column_name]
        exact = col.dropna().nunique()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact + 1, r.column_name


def test_missing_by_source_file(spark, sf001):
    from prepline.plans import uploads
    mapped = uploads.mapped_upload_rows(spark, sf001).toPandas()
    got = {(r.file_id, r.column_name): (r.rows, r.missing) for r in quality.missing_by_source_file(spark, sf001).collect()}
    cols = [c for c in mapped.columns if c not in ("file_id", "row_index")]
    for file_id, g in mapped.groupby("file_id"):
        for c in cols:
            assert got[(file_id, c)] == (len(g), int(g[c].isna().sum())), (file_id, c)
