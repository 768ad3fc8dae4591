"""Cleaning jobs over the measurements table.

Jobs with side outputs (change totals, removed counts) write them as small
tables in a fresh folder of the shared work area and return the main result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.dates import parse_any, slash_dates
from prepline.functions.tokens import standardize_missing
from prepline.operators import clean, filters
from prepline.operators.common import with_stats
from prepline.operators.linkage import comparable_text
from prepline.session import run_dir
from prepline.sources.tables import read_table

ARRIVAL_ORDER = ["received_at", "measurement_id"]


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def standardize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tokens in text and NaN in floats become NULL."""
    return standardize_missing(_m(spark, data_dir))


def lowercase_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string column lower-cased; other columns unchanged."""
    m = _m(spark, data_dir)
    return m.select(*[F.lower(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                      for f in m.schema.fields])


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows over all columns (NULL equals NULL, NaN equals NaN)."""
    return _m(spark, data_dir).distinct()


def drop_rows_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both result and depth present."""
    return clean.drop_missing(_m(spark, data_dir), ["result", "depth_m"]).select("measurement_id", "result", "depth_m")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing result filled by mean, median and zero; depth by 0.5; qualifier by
    the text fill and by '0'."""
    m = _m(spark, data_dir)
    a = clean.impute(m.select("measurement_id", F.col("result").alias("result_mean"),
                              F.col("result").alias("result_median"), F.col("result").alias("result_zero"),
                              F.col("depth_m").alias("depth_custom"), F.col("qualifier").alias("qualifier_filled"),
                              F.col("qualifier").alias("qualifier_zero")),
                     ["result_mean", "qualifier_filled"], "mean")
    a = clean.impute(a, ["result_median"], "median")
    a = clean.impute(a, ["result_zero", "qualifier_zero"], "zero")
    return clean.impute(a, ["depth_custom"], "custom", "0.5")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL site and lab names filled with the column's most frequent value."""
    m = _m(spark, data_dir).select("measurement_id", "site_name", "lab_name")
    return clean.impute(m, ["site_name", "lab_name"], "mode")


def correct_formats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Date and number text converted to typed values with change flags; the
    totals (date values, number values, affected rows) are written beside."""
    m = _m(spark, data_dir).select("measurement_id", F.col("sampled_on_text").alias("sampled_on"),
                                   F.col("result_text").alias("result_number"))
    fixed = clean.correct_formats(m, ["sampled_on"], ["result_number"]).select(
        "measurement_id", "sampled_on", "result_number",
        F.col("__changed_sampled_on").alias("date_changed"), F.col("__changed_result_number").alias("number_changed"))
    totals = fixed.agg(F.count_if("date_changed").alias("date_values"),
                       F.count_if("number_changed").alias("number_values"),
                       F.count_if(F.col("date_changed") | F.col("number_changed")).alias("affected_rows"))
    totals.write.parquet(f"{out_dir or run_dir(spark, 'correct_formats')}/totals")
    return fixed


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score and IQR limits with outlier counts for result, detection limit, depth."""
    return clean.outlier_bounds(_m(spark, data_dir), ["result", "detection_limit", "depth_m"])


def remove_outliers_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score outlier rows removed by result, then by depth on the survivors."""
    m = _m(spark, data_dir).select("measurement_id", "result", "depth_m")
    return clean.remove_outliers(m, ["result", "depth_m"], "zscore")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result and depth capped at z-score and at IQR limits."""
    m = _m(spark, data_dir).select("measurement_id", "result", "depth_m")
    z = clean.cap_outliers(m, ["result", "depth_m"], "zscore", suffix="_z")
    zi = clean.cap_outliers(z.select("measurement_id", "result", "depth_m", "result_z", "depth_m_z"),
                            ["result", "depth_m"], "iqr", suffix="_iqr")
    return zi.select("measurement_id", "result_z", "result_iqr", F.col("depth_m_z").alias("depth_z"),
                     F.col("depth_m_iqr").alias("depth_iqr"))


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result outliers replaced by the mean or median of the non-outliers."""
    m = _m(spark, data_dir).select("measurement_id", "result")
    a = clean.replace_outliers(m, ["result"], "zscore", "mean", suffix="_zm")
    a = clean.replace_outliers(a, ["result"], "zscore", "median", suffix="_zd")
    a = clean.replace_outliers(a, ["result"], "iqr", "mean", suffix="_im")
    a = clean.replace_outliers(a, ["result"], "iqr", "median", suffix="_id")
    return a.select("measurement_id", F.col("result_zm").alias("z_mean"), F.col("result_zd").alias("z_median"),
                    F.col("result_im").alias("iqr_mean"), F.col("result_id").alias("iqr_median"))


def remove_duplicates_keep_first(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First row (by arrival) of each (site, analyte, sampling time) group, and of
    each group of identical rows; removed counts per subset are written beside."""
    m = _m(spark, data_dir)
    cols = ["measurement_id", "site_code", "analyte", "sampled_at", "received_at"]
    keys = clean.keep_first(m, ["site_code", "analyte", "sampled_at"], ARRIVAL_ORDER)
    whole = m.distinct()
    out = (keys.select(F.lit("keys").alias("subset"), *cols)
           .unionByName(whole.select(F.lit("all").alias("subset"), *cols)))
    total = m.agg(F.count(F.lit(1)).alias("rows"))
    kept = out.groupBy("subset").agg(F.count(F.lit(1)).alias("kept"))
    removed = with_stats(kept, total).select(
        "subset", (F.col("rows") - F.col("kept")).alias("removed"))
    removed.write.parquet(f"{out_dir or run_dir(spark, 'remove_duplicates')}/removed")
    return out


def round_half_even(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Result and detection limit rounded to 2 decimals (halves to even); changed
    value counts per column are written beside."""
    m = _m(spark, data_dir).select("measurement_id", "result", "detection_limit")
    r = clean.round_half_even(m, ["result", "detection_limit"], 2)
    counts = r.agg(F.count_if("__changed_result").alias("result"),
                   F.count_if("__changed_detection_limit").alias("detection_limit"))
    counts.select(F.explode(F.array(
        F.struct(F.lit("result").alias("column_name"), F.col("result").alias("changed")),
        F.struct(F.lit("detection_limit").alias("column_name"), F.col("detection_limit").alias("changed"))
    )).alias("s")).select("s.*").write.parquet(f"{out_dir or run_dir(spark, 'round')}/changed")
    return r.select("measurement_id", "result", "detection_limit")


def change_samples(spark: SparkSession, data_dir: str, samples: int = 3) -> DataFrame:
    """First three changed rows per column (arrival order) when result and depth are
    capped at IQR limits.  ``row_number() <= 3`` per column is planned as a group
    limit applied inside each map task before the shuffle."""
    m = _m(spark, data_dir).select("measurement_id", "received_at", "result", "depth_m")
    capped = clean.cap_outliers(m, ["result", "depth_m"], "iqr", suffix="_after")
    long = capped.select("measurement_id", "received_at", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("before"), F.col(c + "_after").alias("after"))
        for c in ["result", "depth_m"]])).alias("s")).select("measurement_id", "received_at", "s.*")
    changed = long.where(~F.col("before").eqNullSafe(F.col("after")))
    w = Window.partitionBy("column_name").orderBy(*ARRIVAL_ORDER)
    return (changed.withColumn("sample_no", F.row_number().over(w)).where(F.col("sample_no") <= samples)
            .select("column_name", F.col("sample_no").cast("int"), "measurement_id", "before", "after"))


def date_order_by_lab(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sampling dates, with slash dates such as 03/04/2024 read as the lab's other dates show.

    A slash date that is real in one order only is evidence of its lab's order.  One that is
    real in both follows the order with more evidence in its lab; without a majority, or
    without a lab, it stays NULL.  The evidence, the order taken and the dates left undecided
    are written per lab as ``orders``."""
    root = out_dir or run_dir(spark, "date_order")
    text = F.col("sampled_on_text")
    month_first, day_first = slash_dates(text)
    m = _m(spark, data_dir).select("measurement_id", comparable_text(F.col("lab_name")).alias("lab"), parse_any(text).alias("read"),
                                   month_first.alias("month_first"), day_first.alias("day_first"))
    two_ways = F.coalesce(F.col("month_first") != F.col("day_first"), F.lit(False))
    rows = m.withColumn("ambiguous", two_ways)
    shown = lambda one, other: F.count_if(F.col(one).isNotNull() & F.col(other).isNull())
    counts = rows.groupBy("lab").agg(shown("month_first", "day_first").alias("month_first_dates"), shown("day_first", "month_first").alias("day_first_dates"),
                                     F.count_if("ambiguous").alias("ambiguous_dates"))
    lead = F.when(F.col("lab").isNotNull(), F.signum(F.col("month_first_dates") - F.col("day_first_dates")))
    order = F.when(lead > 0, "month first").when(lead < 0, "day first")
    counts.withColumn("date_order", order).withColumn("undecided_dates", F.when(order.isNull(), F.col("ambiguous_dates")).otherwise(0)) \
          .write.parquet(f"{root}/orders")
    # One row per lab, and Spark knows the size of a stored table.
    orders = spark.read.parquet(f"{root}/orders").where("date_order IS NOT NULL").select("lab", "date_order")
    taken = (F.when(~F.col("ambiguous"), F.coalesce("month_first", "day_first", "read"))
             .when(F.col("date_order") == "month first", F.col("month_first")).when(F.col("date_order") == "day first", F.col("day_first")))
    return rows.join(orders, "lab", "left").select("measurement_id", "lab", taken.alias("sampled_on"), "ambiguous")


def apply_value_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value rules applied to the text columns, later rule winning."""
    m = _m(spark, data_dir).select("measurement_id", "site_code", "site_name", "lab_name", "analyte", "unit",
                                   "qualifier")
    rules = read_table(spark, data_dir, "value_rules")
    return clean.apply_value_mapping(m, rules)


def filter_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows and id sum for every filter rule, all rules in one scan.

    The rules table is a small configuration table; its rows become predicates."""
    rules = [(r["rule_id"], r["column_name"], r["operator"], r["value"])
             for r in read_table(spark, data_dir, "filter_rules").collect()]
    return filters.filter_summary(_m(spark, data_dir), rules, "measurement_id")




# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKENS = "('None','NA','N/A','na','n/a','null','NULL','nan','NaN','')"
_STRINGS = ["site_code", "site_name", "lab_name", "analyte", "unit", "result_text", "sampled_on_text", "qualifier",
            "comments"]
_FLOATS = ["result", "detection_limit", "depth_m"]

STANDARDIZE_MISSING_TOKENS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" if c in _STRINGS
    else f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _FLOATS else c
    for c in ["measurement_id", "site_code", "site_name", "lab_name", "analyte", "unit", "sampled_at", "received_at",
              "result", "detection_limit", "depth_m", "replicate", "result_text", "sampled_on_text", "qualifier",
              "comments"]) + " FROM measurements"

LOWERCASE_TEXT_COLUMNS_SQL = "SELECT " + ", ".join(
    f"lower({c}) AS {c}" if c in _STRINGS else c
    for c in ["measurement_id", "site_code", "site_name", "lab_name", "analyte", "unit", "sampled_at", "received_at",
              "result", "detection_limit", "depth_m", "replicate", "result_text", "sampled_on_text", "qualifier",
              "comments"]) + " FROM measurements"

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM measurements"

DROP_ROWS_WITH_MISSING_SQL = """
SELECT measurement_id, result, depth_m FROM measurements
WHERE result IS NOT NULL AND NOT isnan(result) AND depth_m IS NOT NULL AND NOT isnan(depth_m)
"""

IMPUTE_MISSING_SQL = """
WITH s AS (SELECT avg(CASE WHEN isnan(result) THEN NULL ELSE result END) AS mean,
                  quantile_cont(CASE WHEN isnan(result) THEN NULL ELSE result END, 0.5) AS med FROM measurements)
SELECT measurement_id,
       CASE WHEN result IS NULL OR isnan(result) THEN s.mean ELSE result END AS result_mean,
       CASE WHEN result IS NULL OR isnan(result) THEN s.med ELSE result END AS result_median,
       CASE WHEN result IS NULL OR isnan(result) THEN 0.0 ELSE result END AS result_zero,
       CASE WHEN depth_m IS NULL OR isnan(depth_m) THEN 0.5 ELSE depth_m END AS depth_custom,
       coalesce(qualifier, 'N/A') AS qualifier_filled, coalesce(qualifier, '0') AS qualifier_zero
FROM measurements, s
"""

IMPUTE_MODE_SQL = """
WITH sm AS (SELECT site_name AS v FROM measurements WHERE site_name IS NOT NULL GROUP BY site_name
            ORDER BY count(*) DESC, site_name LIMIT 1),
     lm AS (SELECT lab_name AS v FROM measurements WHERE lab_name IS NOT NULL GROUP BY lab_name
            ORDER BY count(*) DESC, lab_name LIMIT 1)
SELECT measurement_id, coalesce(site_name, (SELECT v FROM sm)) AS site_name,
       coalesce(lab_name, (SELECT v FROM lm)) AS lab_name
FROM measurements
"""

_OUTLIER_COLUMNS = ["result", "detection_limit", "depth_m"]

OUTLIER_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH x AS (SELECT {c} AS v FROM measurements WHERE {c} IS NOT NULL AND NOT isnan({c})),
  s AS (SELECT count(*) n, avg(v) m, stddev_pop(v) sp, stddev_samp(v) ss,
               quantile_cont(v, 0.25) q1, quantile_cont(v, 0.75) q3 FROM x)
  SELECT '{c}' AS column_name, 'zscore' AS method, s.n, s.m - 3 * s.ss AS lower, s.m + 3 * s.ss AS upper,
         (SELECT count(*) FROM x WHERE s.sp > 0 AND abs(v - s.m) > 3 * s.sp) AS outliers,
         100.0 * (SELECT count(*) FROM x WHERE s.sp > 0 AND abs(v - s.m) > 3 * s.sp) / s.n AS percent
  FROM s WHERE s.n >= 3
  UNION ALL
  SELECT '{c}', 'iqr', s.n, s.q1 - 1.5 * (s.q3 - s.q1), s.q3 + 1.5 * (s.q3 - s.q1),
         (SELECT count(*) FROM x WHERE v < s.q1 - 1.5 * (s.q3 - s.q1) OR v > s.q3 + 1.5 * (s.q3 - s.q1)),
         100.0 * (SELECT count(*) FROM x WHERE v < s.q1 - 1.5 * (s.q3 - s.q1) OR v > s.q3 + 1.5 * (s.q3 - s.q1)) / s.n
  FROM s WHERE s.n >= 3)""" for c in _OUTLIER_COLUMNS)

REMOVE_OUTLIERS_SEQUENTIAL_SQL = """
WITH a AS (SELECT measurement_id, result, depth_m FROM measurements),
s1 AS (SELECT count(*) n, avg(result) m, stddev_pop(result) sp FROM a WHERE result IS NOT NULL AND NOT isnan(result)),
b AS (SELECT a.* FROM a, s1 WHERE NOT (s1.n >= 3 AND s1.sp > 0 AND result IS NOT NULL AND NOT isnan(result)
                                     AND abs(result - s1.m) > 3 * s1.sp)),
s2 AS (SELECT count(*) n, avg(depth_m) m, stddev_pop(depth_m) sp FROM b WHERE depth_m IS NOT NULL AND NOT isnan(depth_m))
SELECT b.* FROM b, s2 WHERE NOT (s2.n >= 3 AND s2.sp > 0 AND depth_m IS NOT NULL AND NOT isnan(depth_m)
                                AND abs(depth_m - s2.m) > 3 * s2.sp)
"""


def _cap_sql(c: str, method: str) -> str:
    lo = "s.m - 3 * s.ss" if method == "z" else "s.q1 - 1.5 * (s.q3 - s.q1)"
    hi = "s.m + 3 * s.ss" if method == "z" else "s.q3 + 1.5 * (s.q3 - s.q1)"
    return (f"(SELECT CASE WHEN s.n >= 3 AND mt.{c} IS NOT NULL AND NOT isnan(mt.{c}) "
            f"THEN least(greatest(mt.{c}, {lo}), {hi}) ELSE mt.{c} END FROM "
            f"(SELECT count(v) n, avg(v) AS m, stddev_samp(v) ss, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.75) q3 "
            f"FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM measurements)) s)")


CAP_OUTLIERS_SQL = (f"SELECT measurement_id, {_cap_sql('result', 'z')} AS result_z, {_cap_sql('result', 'i')} AS result_iqr, "
                    f"{_cap_sql('depth_m', 'z')} AS depth_z, {_cap_sql('depth_m', 'i')} AS depth_iqr FROM measurements mt")

REPLACE_OUTLIERS_SQL = """
WITH x AS (SELECT measurement_id, result, CASE WHEN isnan(result) THEN NULL ELSE result END AS v FROM measurements),
s AS (SELECT count(v) n, avg(v) m, stddev_pop(v) sp, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.75) q3 FROM x),
f AS (SELECT x.*, s.n >= 3 AND v IS NOT NULL AND s.sp > 0 AND abs(v - s.m) > 3 * s.sp AS zo,
             s.n >= 3 AND v IS NOT NULL AND (v < s.q1 - 1.5 * (s.q3 - s.q1) OR v > s.q3 + 1.5 * (s.q3 - s.q1)) AS io
      FROM x, s),
r AS (SELECT avg(v) FILTER (WHERE NOT zo) zm, quantile_cont(v, 0.5) FILTER (WHERE NOT zo) zd,
             avg(v) FILTER (WHERE NOT io) im, quantile_cont(v, 0.5) FILTER (WHERE NOT io) id FROM f)
SELECT measurement_id, CASE WHEN zo THEN r.zm ELSE result END AS z_mean, CASE WHEN zo THEN r.zd ELSE result END AS z_median,
       CASE WHEN io THEN r.im ELSE result END AS iqr_mean, CASE WHEN io THEN r.id ELSE result END AS iqr_median
FROM f, r
"""

REMOVE_DUPLICATES_KEEP_FIRST_SQL = """
SELECT 'keys' AS subset, measurement_id, site_code, analyte, sampled_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY site_code, analyte, sampled_at ORDER BY received_at, measurement_id) AS rn
  FROM measurements) WHERE rn = 1
UNION ALL
SELECT 'all', measurement_id, site_code, analyte, sampled_at, received_at FROM (SELECT DISTINCT * FROM measurements)
"""

ROUND_HALF_EVEN_SQL = """
SELECT measurement_id, CAST(round_even(result * 100, 0) AS DOUBLE) / 100 AS result,
       CAST(round_even(detection_limit * 100, 0) AS DOUBLE) / 100 AS detection_limit
FROM measurements
"""

CHANGE_SAMPLES_SQL = """
WITH s AS (SELECT quantile_cont(CASE WHEN isnan(result) THEN NULL ELSE result END, 0.25) rq1,
                  quantile_cont(CASE WHEN isnan(result) THEN NULL ELSE result END, 0.75) rq3,
                  quantile_cont(CASE WHEN isnan(depth_m) THEN NULL ELSE depth_m END, 0.25) dq1,
                  quantile_cont(CASE WHEN isnan(depth_m) THEN NULL ELSE depth_m END, 0.75) dq3,
                  count(CASE WHEN isnan(result) THEN NULL ELSE result END) rn,
                  count(CASE WHEN isnan(depth_m) THEN NULL ELSE depth_m END) dn FROM measurements),
c AS (SELECT 'result' AS column_name, measurement_id, received_at, result AS before,
             least(greatest(result, rq1 - 1.5 * (rq3 - rq1)), rq3 + 1.5 * (rq3 - rq1)) AS after
      FROM measurements, s WHERE rn >= 3 AND result IS NOT NULL AND NOT isnan(result)
      UNION ALL
      SELECT 'depth_m', measurement_id, received_at, depth_m,
             least(greatest(depth_m, dq1 - 1.5 * (dq3 - dq1)), dq3 + 1.5 * (dq3 - dq1))
      FROM measurements, s WHERE dn >= 3 AND depth_m IS NOT NULL AND NOT isnan(depth_m))
SELECT column_name, CAST(sample_no AS INTEGER) AS sample_no, measurement_id, before, after FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY received_at, measurement_id) AS sample_no
  FROM c WHERE before <> after) WHERE sample_no <= 3
"""

APPLY_VALUE_MAPPING_SQL = """
WITH w AS (SELECT column_name, from_value, arg_max(to_value, rule_id) AS to_value FROM value_rules
           WHERE from_value IS NOT NULL AND to_value IS NOT NULL GROUP BY column_name, from_value)
SELECT measurement_id,
  coalesce((SELECT to_value FROM w WHERE column_name = 'site_code' AND from_value = m.site_code), site_code) AS site_code,
  coalesce((SELECT to_value FROM w WHERE column_name = 'site_name' AND from_value = m.site_name), site_name) AS site_name,
  coalesce((SELECT to_value FROM w WHERE column_name = 'lab_name' AND from_value = m.lab_name), lab_name) AS lab_name,
  coalesce((SELECT to_value FROM w WHERE column_name = 'analyte' AND from_value = m.analyte), analyte) AS analyte,
  coalesce((SELECT to_value FROM w WHERE column_name = 'unit' AND from_value = m.unit), unit) AS unit,
  coalesce((SELECT to_value FROM w WHERE column_name = 'qualifier' AND from_value = m.qualifier), qualifier) AS qualifier
FROM measurements m
"""
