"""Reports on quantiles, typos, repeated files and chosen quality sections, against values
worked out by hand or by brute force on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

from compare import compare, duck
from prepline.functions.similarity import ratio
from prepline.operators import matching, quality
from prepline.operators.quantiles import exact_quantiles, grouped_quantiles, quantile_report
from prepline.plans import jobs, profiling, uploads
from prepline.plans import quality as quality_jobs
from pyspark.sql import functions as F


def test_quantile_report_equals_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert not compare(profiling.exact_quantile_report(spark, folder), duck(folder), profiling.EXACT_QUANTILE_REPORT_SQL)


def test_quantile_ranks_with_infinities_and_far_values(spark):
    values = [-math.inf, -1e308, 5e-324, 0.0, 1.0, 2.0, 3.0, 1e308, math.inf, math.inf]
    df = spark.createDataFrame([(v, None) for v in [*values * 3, None, math.nan]], "x double, y double")
    levels = [0.1, 0.2, 0.3, 0.5, 0.7, 0.9]
    got = {r["p"]: r["value"] for r in quantile_report(df, ["x", "y"], levels, buckets=4, max_rows=2).collect()}
    assert got == {p: sorted(values)[round(p * 10) - 1] for p in levels}
    inside = F.nanvl("x", F.lit(None).cast("double"))
    assert exact_quantiles(df, {"x": inside}, [0.0, 1.0], buckets=4, max_rows=2)["x"] == [-math.inf, math.inf]
    row = grouped_quantiles(df.withColumn("g", F.lit("a")), "g", inside, [0.0, 1.0], buckets=4, max_rows=2).first()
    assert (row["n"], row["q0"], row["q1"]) == (30, -math.inf, math.inf)


def test_typo_corrections_equal_brute_force(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/measurements.parquet")
    missing = {"None", "NA", "N/A", "na", "n/a", "null", "NULL", "nan", "NaN", ""}
    expected = set()
    for column in ("site_name", "lab_name", "analyte", "unit"):
        counts = Counter(" ".join(r[0].split()).lower() for r in df.select(column).collect() if r[0] not in missing | {None})
        for v, n in counts.items():
            found = [(-ratio(c, v), -m, c) for c, m in counts.items()
                     if c != v and min(len(c), len(v)) >= 3 and m >= 10 * n and ratio(c, v) >= 0.8]
            if found:
                s, m, c = min(found)
                expected.add((column, v, n, c, -m, -s))
    assert {tuple(r) for r in quality_jobs.category_typo_corrections(spark, sf0001).collect()} == expected


def test_types_from_distinct_values_equal_row_tests(spark, sf0001, odd):
    for folder in (sf0001, odd):
        df = spark.read.parquet(f"{folder}/measurements.parquet")
        by_row, by_value = quality.Context(df), quality.Context(df, reuse=True)
        for name in ("shares", "numeric_shares"):
            assert set(map(tuple, getattr(by_row, name).collect())) == set(map(tuple, getattr(by_value, name).collect()))


def test_sections_are_independent(spark, sf0001):
    def rows(df):
        return Counter(map(tuple, df.collect()))

    whole = rows(quality_jobs.quality_report_by_section(spark, sf0001))
    assert {r[0] for r in whole} == set(quality.SECTIONS)
    for section in quality.SECTIONS:
        part = rows(quality_jobs.quality_report_by_section(spark, sf0001, (section,)))
        assert part == Counter({r: n for r, n in whole.items() if r[0] == section})
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "NA")], "x int, y string")
    assert rows(quality.findings_by_section(df, ("missing_values", "duplicates"))) == Counter([
        ("missing_values", "x", 1, 25.0, None), ("missing_values", "y", 1, 25.0, None), ("duplicates", None, 1, 25.0, None)])
    assert not quality.findings_by_section(df.limit(0)).collect()


def test_duplicate_impact_adds_up(spark, sf0001):
    rows = uploads.duplicate_impact_by_file(spark, sf0001).collect()
    assert len({r["file_id"] for r in rows}) == len(rows)
    assert all(min(r) >= 0 and r["rows"] == r["kept"] + r["repeats_within"] + r["repeats_of_earlier"] for r in rows)
    assert sum(r["kept"] for r in rows) == jobs.compile_uploads(spark, sf0001).count()


def test_combined_results(spark, sf0001):
    names = [c for c, _ in uploads.combine_result_tables(spark, sf0001).dtypes]
    assert names[:3] == ["measurement_id", "site_code", "site_name"] and names[-3:] == ["sample_id", "sampled_on", "method"]


def test_sheet_wins_over_exact_match(spark):
    headers = spark.createDataFrame([(1, 1, "Site"), (1, 2, "Site"), (1, 3, "Lab"), (1, 4, "lab"), (2, 1, "Lab")],
                                    "file_id int, ordinal int, header string")
    targets = spark.createDataFrame([(1, "Site"), (2, "Lab")], "ordinal int, header string")
    sheets = spark.createDataFrame([(1, 1, "Lab", "x"), (1, 2, "Lab", None), (1, 3, "new", ""), (1, 4, None, "y"), (9, 5, "a", "b")],
                                   "file_id int, row_no int, source string, target string")
    got = matching.strict_sheet_mapping(headers, targets, sheets)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "Lab", None), (1, "Site", "Site"), (1, "new", ""), (2, "Lab", "Lab")]
