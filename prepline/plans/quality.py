"""Quality-check jobs over the measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.operators import quality
from prepline.operators.linkage import comparable_text, link_records
from prepline.plans.profiling import type_suggestion_sql
from prepline.session import run_dir
from prepline.sources.tables import read_table


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_check(_m(spark, data_dir))


def type_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_mismatch_check(_m(spark, data_dir))


def case_variation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.case_variation_check(_m(spark, data_dir))


def length_variation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.length_variation_check(_m(spark, data_dir))


def decimal_places_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.decimal_places_check(_m(spark, data_dir))


def date_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_format_check(_m(spark, data_dir))


def column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_consistency(_m(spark, data_dir)).drop("__pos")


def potential_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.potential_typos(_m(spark, data_dir))


def typo_candidates_at_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typo pairs in every string column but free-text comments, by q-gram blocking."""
    return quality.typo_candidates(_m(spark, data_dir), exclude=("comments",))


def zscore_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zscore_outlier_check(_m(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole quality job: writes the per-column issue table and the one-row summary
    under ``out_dir`` (a fresh folder in the shared work area by default) and
    returns the issue table read back."""
    report, summary = quality.quality_report(_m(spark, data_dir))
    out = out_dir or run_dir(spark, "quality_report")
    report.write.parquet(f"{out}/issues")
    issues = spark.read.parquet(f"{out}/issues")
    summary.write.parquet(f"{out}/summary")
    return issues.orderBy("__pos").drop("__pos")


def cleaning_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions ranked from the quality report (the report is written once and
    read back, so its checks are not re-planned under the ranking window)."""
    m = _m(spark, data_dir)
    report, _ = quality.quality_report(m)
    out = run_dir(spark, "suggestions")
    report.write.parquet(f"{out}/issues")
    return quality.cleaning_suggestions(m, spark.read.parquet(f"{out}/issues"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COLUMNS = ["measurement_id", "site_code", "site_name", "lab_name", "analyte", "unit", "sampled_at", "received_at",
            "result", "detection_limit", "depth_m", "replicate", "result_text", "sampled_on_text", "qualifier",
            "comments"]
_FLOATS = ["result", "detection_limit", "depth_m"]
_STRINGS = ["site_code", "site_name", "lab_name", "analyte", "unit", "result_text", "sampled_on_text", "qualifier",
            "comments"]
_TOKENS = "('None','NA','N/A','na','n/a','null','NULL','nan','NaN','')"


def _std(c: str) -> str:
    """Token-standardised value of a column in SQL."""
    if c in _STRINGS:
        return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"
    if c in _FLOATS:
        return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return c


MISSING_VALUE_CHECK_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_std(c)} IS NULL) AS count, "
    f"round_even(100.0 * count(*) FILTER (WHERE {_std(c)} IS NULL) / count(*), 2) AS percent, "
    f"round_even(100.0 * count(*) FILTER (WHERE {_std(c)} IS NULL) / count(*), 2) > 20 AS high FROM measurements"
    for c in _COLUMNS) + ") WHERE count > 0"

# Missing tokens read neither as dates nor as numbers, so shares over the raw text
# equal shares after token standardisation.
TYPE_MISMATCH_CHECK_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    type_suggestion_sql(c) for c in _STRINGS) + ") WHERE suggested_type IS NOT NULL"

_LONG_STRINGS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_std(c)} AS value FROM measurements"
                                   for c in _STRINGS)

CASE_VARIATION_CHECK_SQL = f"""
WITH v AS (SELECT DISTINCT column_name, value FROM ({_LONG_STRINGS}) WHERE value IS NOT NULL)
SELECT column_name, lower(value) AS lower_value, list_sort(list(value)) AS variants, CAST(count(*) AS INTEGER) AS n_variants
FROM v GROUP BY column_name, lower(value) HAVING count(*) >= 2
"""

LENGTH_VARIATION_CHECK_SQL = f"""
WITH v AS (SELECT column_name, length(value) AS len, count(*) AS n FROM ({_LONG_STRINGS}) WHERE value IS NOT NULL
           GROUP BY column_name, len),
c AS (SELECT column_name, arg_max(len, n * 100000 - len) AS dominant_length, max(n) AS top, sum(n) AS total,
             count(*) AS n_lengths FROM v GROUP BY column_name)
SELECT column_name, CAST(dominant_length AS INTEGER) AS dominant_length,
       round_even(100.0 * top / total, 2) AS dominant_percent, CAST(n_lengths AS INTEGER) AS n_lengths,
       round_even(100.0 * top / total, 2) < 90 AS varies
FROM c WHERE n_lengths > 1
"""

ZSCORE_OUTLIER_CHECK_SQL = "SELECT column_name, count, round_even(100.0 * count / n, 2) AS percent, " \
    "round_even(100.0 * count / n, 2) > 5 AS high FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM measurements, (SELECT avg({_std(c)}) m, "
        f"stddev_pop({_std(c)}) s FROM measurements) st WHERE st.s > 0 AND abs({_std(c)} - st.m) / st.s > 3) AS count, "
        f"(SELECT count({_std(c)}) FROM measurements) AS n"
        for c in ["measurement_id", "result", "detection_limit", "depth_m", "replicate"]) + \
    ") WHERE n > 10 AND count > 0"


def missing_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every template column per uploaded file (after mapping):
    shows which lab's export leaves a column empty or lacks it."""
    from prepline.operators import compile as comp
    mapped, names = comp.mapped_rows(*(read_table(spark, data_dir, n) for n in
                                       ("uploads", "upload_headers", "upload_rows", "header_templates")))
    return quality.missing_by_source(mapped, names)


def site_code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site codes carrying more than one site name once case and spacing are
    cleaned: candidates for a value-mapping rule or a data correction."""
    return quality.code_name_conflicts(_m(spark, data_dir), "site_code", "site_name")


def category_typo_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections for rare misspellings of sites, labs, analytes and units."""
    return quality.typo_corrections(_m(spark, data_dir), ["site_name", "lab_name", "analyte", "unit"])


def potential_duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that were probably entered more than once, in groups for review: same site,
    about the same time and result, and a similar analyte (see ``link_records``)."""
    m = read_table(spark, data_dir, "measurements")
    return link_records(m.select(
        F.col("measurement_id").alias("id"), comparable_text(F.col("site_code")).alias("place"), comparable_text(F.col("analyte")).alias("name"),
        F.col("sampled_at").alias("at"), F.col("result").alias("amount"))).withColumnRenamed("id", "measurement_id")


def quality_report_by_section(spark: SparkSession, data_dir: str,
                              sections: tuple[str, ...] = tuple(quality.SECTIONS)) -> DataFrame:
    """Quality findings of the chosen sections."""
    return quality.findings_by_section(_m(spark, data_dir), sections)
