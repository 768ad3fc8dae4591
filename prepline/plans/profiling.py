"""Profiling jobs over the measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepline.operators import profile
from prepline.operators.quantiles import quantile_report
from prepline.sources.tables import read_table


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def column_type_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurements column classified numeric, datetime or text by declared type."""
    return profile.column_categories(_m(spark, data_dir))


def dataset_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and first ten column names."""
    return profile.shape_summary(_m(spark, data_dir))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile: counts, shares and category statistics."""
    return profile.column_statistics(_m(spark, data_dir))


def column_stats_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics in the layout stored after each cleaning step."""
    return profile.column_stats_snapshot(_m(spark, data_dir))


def infer_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns hold dates (80 % of rows read by one layout)."""
    return profile.infer_date_columns(_m(spark, data_dir))


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns hold numbers (80 % of rows read as numbers)."""
    return profile.infer_numeric_columns(_m(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows counted by the set of columns missing together."""
    return profile.missing_patterns(_m(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and deciles of every numeric column."""
    return profile.approx_quantiles(_m(spark, data_dir))


def exact_quantile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and deciles of every numeric column; each is a value of the column."""
    return quantile_report(_m(spark, data_dir), ["measurement_id", "result", "detection_limit", "depth_m", "replicate"],
                           profile.QUANTILE_LEVELS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of every column."""
    return profile.approx_distinct(_m(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an identical earlier row."""
    return profile.duplicate_row_count(_m(spark, data_dir))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows and repeated content under different ids."""
    return profile.duplicate_check(_m(spark, data_dir), "measurement_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

MEASUREMENT_COLUMNS = ["measurement_id", "site_code", "site_name", "lab_name", "analyte", "unit", "sampled_at",
                       "received_at", "result", "detection_limit", "depth_m", "replicate", "result_text",
                       "sampled_on_text", "qualifier", "comments"]
_FLOAT_COLUMNS = ["result", "detection_limit", "depth_m"]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOAT_COLUMNS else f"({c} IS NULL)"


COLUMN_TYPE_CATEGORY_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','FLOAT','DOUBLE','REAL')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE' THEN 'datetime'
            ELSE 'text' END AS category
FROM information_schema.columns WHERE table_name = 'measurements'
"""

DATASET_SHAPE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM measurements) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'measurements') AS columns,
       (SELECT list(column_name ORDER BY ordinal_position)[1:10] FROM information_schema.columns
        WHERE table_name = 'measurements') AS first_columns
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM measurements)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measurements)) AS duplicate_rows
FROM measurements
"""

DUPLICATE_CHECK_SQL = """
WITH a AS (SELECT count(*) n FROM (SELECT DISTINCT * FROM measurements)),
     c AS (SELECT count(*) n FROM (SELECT DISTINCT * EXCLUDE (measurement_id) FROM measurements)),
     r AS (SELECT count(*) n FROM measurements)
SELECT r.n AS rows, r.n - a.n AS exact_duplicates, r.n - c.n AS content_duplicates,
       round_even(100.0 * (r.n - a.n) / r.n, 2) AS duplicate_percent
FROM r, a, c
"""

MISSING_PATTERNS_SQL = (
    "WITH p AS (SELECT list_filter([" + ", ".join(
        f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in MEASUREMENT_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS missing_columns FROM measurements) "
    "SELECT missing_columns, CAST(len(missing_columns) AS INTEGER) AS missing_count, count(*) AS rows "
    "FROM p GROUP BY missing_columns")

_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INF_RE = r"^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
_STRING_COLUMNS = ["site_code", "site_name", "lab_name", "analyte", "unit", "result_text", "sampled_on_text",
                   "qualifier", "comments"]


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}]+|[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}]+$', '', 'g')"


INFER_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, avg(CASE WHEN regexp_matches({_strip_sql(c)}, '{_NUMBER_RE}') "
     f"OR regexp_matches({_strip_sql(c)}, '{_INF_RE}') THEN 1.0 ELSE 0.0 END) AS share, "
     f"avg(CASE WHEN regexp_matches({_strip_sql(c)}, '{_NUMBER_RE}') "
     f"OR regexp_matches({_strip_sql(c)}, '{_INF_RE}') THEN 1.0 ELSE 0.0 END) >= 0.8 AS is_numeric FROM measurements"
     for c in _STRING_COLUMNS]
    + ["SELECT 'measurement_id', NULL, true", "SELECT 'result', NULL, true", "SELECT 'detection_limit', NULL, true",
       "SELECT 'depth_m', NULL, true", "SELECT 'replicate', NULL, true", "SELECT 'sampled_at', NULL, false",
       "SELECT 'received_at', NULL, false"])

_INT_COLUMNS = ["measurement_id", "replicate"]
_TS_COLUMNS = ["sampled_at", "received_at"]


def _stats_sql(c: str) -> str:
    num = c in _FLOAT_COLUMNS or c in _INT_COLUMNS
    ts = c in _TS_COLUMNS
    st = c in _STRING_COLUMNS
    v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in _FLOAT_COLUMNS else c
    cat = "numeric" if num else "datetime" if ts else "text"
    nd, nl, ni, nt = "CAST(NULL AS DOUBLE)", "CAST(NULL AS BIGINT)", "CAST(NULL AS INTEGER)", "CAST(NULL AS TIMESTAMP)"
    pct = lambda x, d="count(*)": f"CASE WHEN {d} > 0 THEN 100.0 * {x} / {d} END"
    miss = f"count(*) FILTER (WHERE {_missing_sql(c)})"
    parts = [f"'{c}' AS column_name", f"'{cat}' AS category", "count(*) AS count", f"{miss} AS missing",
             f"{pct(miss)} AS missing_percent", f'count(DISTINCT {v}) AS "unique"',
             f"{pct(f'count(DISTINCT {v})')} AS unique_percent"]
    if num:
        parts += [f"CAST(min({v}) AS DOUBLE) AS min", f"CAST(max({v}) AS DOUBLE) AS max", f"avg({v}) AS mean",
                  f"quantile_cont(CAST({v} AS DOUBLE), 0.5) AS median", f"stddev_samp({v}) AS std",
                  f"count(*) FILTER (WHERE {v} = 0) AS zeros", f"{pct(f'count(*) FILTER (WHERE {v} = 0)')} AS zeros_percent",
                  f"count(*) FILTER (WHERE {v} < 0) AS negatives",
                  f"{pct(f'count(*) FILTER (WHERE {v} < 0)')} AS negatives_percent"]
    else:
        parts += [f"{nd} AS min", f"{nd} AS max", f"{nd} AS mean", f"{nd} AS median", f"{nd} AS std",
                  f"{nl} AS zeros", f"{nd} AS zeros_percent", f"{nl} AS negatives", f"{nd} AS negatives_percent"]
    if ts:
        parts += [f"min({c}) AS min_time", f"max({c}) AS max_time",
                  f"CAST(floor((epoch_us(max({c})) - epoch_us(min({c}))) / 86400000000.0) AS BIGINT) AS range_days"]
    else:
        parts += [f"{nt} AS min_time", f"{nt} AS max_time", f"{nl} AS range_days"]
    if st:
        nn = f"count({c})"
        parts += [f"CAST(min(length({c})) AS INTEGER) AS min_length", f"CAST(max(length({c})) AS INTEGER) AS max_length",
                  f"avg(length({c})) AS avg_length", f"count(*) FILTER (WHERE {c} = '') AS empty_strings",
                  f"{pct(f'count(*) FILTER (WHERE {c} = {chr(39)}{chr(39)})', nn)} AS empty_percent"]
    else:
        parts += [f"{ni} AS min_length", f"{ni} AS max_length", f"{nd} AS avg_length", f"{nl} AS empty_strings",
                  f"{nd} AS empty_percent"]
    return "SELECT " + ", ".join(parts) + " FROM measurements"


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(_stats_sql(c) for c in MEASUREMENT_COLUMNS)

COLUMN_STATS_SNAPSHOT_SQL = (
    "WITH s AS (" + COLUMN_STATISTICS_SQL + "), t AS (SELECT column_name, lower(data_type) AS dt "
    "FROM information_schema.columns WHERE table_name = 'measurements') "
    "SELECT s.column_name, CASE t.dt WHEN 'timestamp' THEN 'timestamp_ntz' WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' "
    "ELSE t.dt END AS data_type, count - missing AS non_null_count, missing AS missing_count, missing_percent, "
    '"unique" AS unique_count, min, max,' " mean, median, std AS std_dev, min_time, max_time, range_days, "
    "min_length, max_length, avg_length FROM s JOIN t USING (column_name)")

_DD, _YY, _TT = "[0-9]{1,2}", "[0-9]{4}", " [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
# (layout name, whole-text pattern, strptime format) in the order layouts are tried
_DATE_FORMATS = [
    ("yyyy-M-d", f"^{_YY}-{_DD}-{_DD}$", "%Y-%m-%d"), ("M/d/yyyy", f"^{_DD}/{_DD}/{_YY}$", "%m/%d/%Y"),
    ("d/M/yyyy", f"^{_DD}/{_DD}/{_YY}$", "%d/%m/%Y"), ("yyyy/M/d", f"^{_YY}/{_DD}/{_DD}$", "%Y/%m/%d"),
    ("yyyy-M-d H:m:s", f"^{_YY}-{_DD}-{_DD}{_TT}$", "%Y-%m-%d %H:%M:%S"),
    ("M/d/yyyy H:m:s", f"^{_DD}/{_DD}/{_YY}{_TT}$", "%m/%d/%Y %H:%M:%S"),
    ("d/M/yyyy H:m:s", f"^{_DD}/{_DD}/{_YY}{_TT}$", "%d/%m/%Y %H:%M:%S"),
    ("d-MMM-yyyy", f"^{_DD}-[A-Za-z]{{3}}-{_YY}$", "%d-%b-%Y"), ("d-MMMM-yyyy", f"^{_DD}-[A-Za-z]+-{_YY}$", "%d-%B-%Y"),
    ("MMM-d-yyyy", f"^[A-Za-z]{{3}}-{_DD}-{_YY}$", "%b-%d-%Y"), ("MMMM-d-yyyy", f"^[A-Za-z]+-{_DD}-{_YY}$", "%B-%d-%Y"),
]


def _layout_share_sql(c: str) -> str:
    shares = ", ".join(
        f"avg(CASE WHEN regexp_matches({c}, '{rx}') AND try_strptime({c}, '{fmt}') IS NOT NULL THEN 1.0 ELSE 0.0 END)"
        f" AS s{k}" for k, (_, rx, fmt) in enumerate(_DATE_FORMATS))
    names = ", ".join(f"'{n}'" for n, _, _ in _DATE_FORMATS)
    best = " ".join(f"WHEN s{k} = m THEN {k}" for k in range(len(_DATE_FORMATS)))
    return (f"SELECT '{c}' AS column_name, [{names}][(CASE {best} END) + 1] AS best_layout, m AS share, "
            f"m >= 0.8 AS is_date FROM (SELECT *, greatest({', '.join(f's{k}' for k in range(len(_DATE_FORMATS)))}) "
            f"AS m FROM (SELECT {shares} FROM measurements))")


INFER_DATE_COLUMNS_SQL = " UNION ALL ".join(
    [_layout_share_sql(c) for c in _STRING_COLUMNS]
    + ["SELECT 'measurement_id', NULL, NULL, false", "SELECT 'result', NULL, NULL, false",
       "SELECT 'detection_limit', NULL, NULL, false", "SELECT 'depth_m', NULL, NULL, false",
       "SELECT 'replicate', NULL, NULL, false", "SELECT 'sampled_at', NULL, NULL, true",
       "SELECT 'received_at', NULL, NULL, true"])


def type_suggestion_sql(c: str) -> str:
    """DuckDB SQL: the type a text column would convert to (date first, then number)."""
    date = _layout_share_sql(c)
    num = (f"avg(CASE WHEN regexp_matches({_strip_sql(c)}, '{_NUMBER_RE}') OR regexp_matches({_strip_sql(c)}, "
           f"'{_INF_RE}') THEN 1.0 ELSE 0.0 END)")
    return (f"SELECT column_name, 'string' AS current_type, CASE WHEN share >= 0.8 THEN 'datetime' "
            f"WHEN (SELECT {num} FROM measurements) >= 0.8 THEN 'numeric' END AS suggested_type FROM ({date})")


EXACT_QUANTILE_REPORT_SQL = f"""
WITH v AS (UNPIVOT (SELECT CAST(measurement_id AS DOUBLE) AS measurement_id, result, detection_limit, depth_m,
                           CAST(replicate AS DOUBLE) AS replicate FROM measurements)
           ON measurement_id, result, detection_limit, depth_m, replicate INTO NAME column_name VALUE value),
r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS k,
             count(*) OVER (PARTITION BY column_name) AS n FROM v WHERE NOT isnan(value))
SELECT column_name, CAST(p AS DOUBLE) AS p, value, n
FROM r, (SELECT unnest({profile.QUANTILE_LEVELS})::DECIMAL(3, 2) AS p) WHERE k = ceil(p * n)
"""
