"""Plan shape: what reaches the Parquet scan, which operators appear.

These are the properties that decide cost on a large cluster: pruned columns
and pushed filters at the scan, no row-at-a-time Python, no cartesian or
nested-loop joins over table rows, and group limits applied before shuffles."""

from __future__ import annotations

import pytest

from prepline.plans import charts, cleaning, profiling, quality, uploads
from prepline.streaming.lateness import mark_late
from prepline.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(charts.histogram_counts(spark, sf001))
    assert "ReadSchema: struct<analyte:string,result:double>" in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan(cleaning.drop_rows_with_missing(spark, sf001))
    assert "PushedFilters: [IsNotNull(result), IsNotNull(depth_m)]" in p


@pytest.mark.parametrize("job", [profiling.column_statistics, quality.missing_value_check, charts.box_plot_stats,
                                 cleaning.cap_outliers, cleaning.remove_duplicates_keep_first,
                                 cleaning.filter_by_rule, uploads.mapped_upload_rows, uploads.file_manifest,
                                 quality.zscore_outlier_check, charts.binned_bar_means])
def test_no_python_rows_and_no_cartesian(spark, sf001, job):
    p = plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


def test_python_only_on_candidate_pairs(spark, sf001):
    p = plan(quality.potential_typos(spark, sf001))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p
    # the native length and edit-distance bounds run before the Python ratio
    assert "levenshtein" in p


def test_group_limits_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(uploads.file_preview(spark, sf001))
    assert "WindowGroupLimit" in plan(cleaning.change_samples(spark, sf001))


def test_compile_keeps_rows_as_rows(spark, sf001):
    p = optimized(uploads.mapped_upload_rows(spark, sf001))
    # the only explode pairs distinct header texts with the template's targets;
    # the row table's cell arrays are never exploded
    assert "explode(cells" not in p and "posexplode(cells" not in p


def test_dedupe_is_partial_aggregate(spark, sf001):
    p = plan(cleaning.remove_duplicates_keep_first(spark, sf001))
    assert "partial_min_by" in p


def test_lateness_has_no_global_sort(spark, sf001):
    m = read_table(spark, sf001, "measurements").where("sampled_at IS NOT NULL")
    import datetime as dt
    p = plan(mark_late(m, "sampled_at", ["received_at", "measurement_id"], dt.timedelta(days=7)))
    # the only unpartitioned window runs over one row per arrival hour
    assert "Window [max(__bm#" in p or "max(__bm" in p
