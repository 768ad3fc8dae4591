"""Chart-data jobs over the measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.operators import charts
from prepline.sources.tables import read_table


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def histogram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result counts in 20 equal-width bins, split by analyte."""
    return charts.histogram(_m(spark, data_dir), "result", "analyte", bins=20)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of result per analyte."""
    return charts.box_stats(_m(spark, data_dir), "result", "analyte")


def binned_bar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean result in ten right-closed depth bins."""
    return charts.binned_means(_m(spark, data_dir), "depth_m", "result", bins=10)


def stacked_bar_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total result per analyte and unit."""
    return charts.stacked_sums(_m(spark, data_dir), "analyte", "unit", "result")


def line_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count/min/max/mean of result per analyte."""
    return charts.daily_series(_m(spark, data_dir), "analyte", "sampled_at", "result").orderBy("analyte", "day")


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth x result point counts on a 50 x 50 grid."""
    return charts.density_grid(_m(spark, data_dir), "depth_m", "result", cells=50)


def reference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and mean -/+ 3 sample std of the measured numeric columns."""
    return charts.reference_lines(_m(spark, data_dir), ["result", "detection_limit", "depth_m", "replicate"])


def ols_trend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of result on depth per analyte."""
    return charts.ols_trend(_m(spark, data_dir), "depth_m", "result", "analyte")


def dashboard_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of a whole dashboard: (chart, x_text, x_number, colour, measure, value).

    histogram: rows per laboratory and unit.  box: quartiles and whiskers of the result per
    analyte and unit.  line: mean result per depth and analyte.  guide: the mean of all
    results, and three standard deviations on either side.  All but the box plots come from
    one scan, whose rows are counted for each chart's grouping at once."""
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    rows = _m(spark, data_dir).select("lab_name", "unit", "analyte", finite("depth_m").alias("depth"), finite("result").alias("y"))
    hist, line, guide = ["lab_name", "unit"], ["depth", "analyte"], []
    spread = 3 * F.stddev_samp("y")
    # The bits of the grouping id tell which of the columns a row is not grouped by.
    sums = rows.groupingSets([hist, line, guide], *hist, *line).agg(
        F.grouping_id().alias("set"), F.count(F.lit(1)).cast("double").alias("count"), F.avg("y").alias("mean"),
        (F.avg("y") - spread).alias("lower"), (F.avg("y") + spread).alias("upper"))

    def chart(source: DataFrame, name: str, measures: list[str], text=None, number=None, colour=None) -> DataFrame:
        column = lambda c, kind: (F.lit(None) if c is None else F.col(c)).cast(kind)
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
        return source.select(F.lit(name).alias("chart"), column(text, "string").alias("x_text"), column(number, "double").alias("x_number"),
                             column(colour, "string").alias("colour"), values.alias("m")).select("chart", "x_text", "x_number", "colour", "m.*")

    boxes = charts.box_stats(rows, "y", "analyte", "unit", tolerance=1e-9)
    return (chart(sums.filter("set = 3"), "histogram", ["count"], text="lab_name", colour="unit")
            .union(chart(boxes, "box", ["q1", "median", "q3", "lower_whisker", "upper_whisker"], text="analyte", colour="unit"))
            .union(chart(sums.filter("set = 12 AND depth IS NOT NULL AND mean IS NOT NULL"), "line", ["mean"], number="depth", colour="analyte"))
            .union(chart(sums.filter("set = 15"), "guide", ["mean", "upper", "lower"])))


def default_chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default x and y columns from the table's numeric columns."""
    return charts.default_axes(_m(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

HISTOGRAM_COUNTS_SQL = """
WITH x AS (SELECT result AS v, analyte FROM measurements WHERE result IS NOT NULL AND NOT isnan(result) AND NOT isinf(result)),
s AS (SELECT min(v) lo, max(v) hi FROM x),
b AS (SELECT analyte, lo, hi, (hi - lo) / 20.0 AS w,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
      FROM x, s)
SELECT bin, analyte, any_value(lo) + (bin - 1) * any_value(w) AS bin_lower, any_value(lo) + bin * any_value(w) AS bin_upper,
       count(*) AS n
FROM b GROUP BY bin, analyte
"""

BOX_PLOT_STATS_SQL = """
WITH x AS (SELECT analyte, result AS v FROM measurements WHERE result IS NOT NULL AND NOT isnan(result) AND NOT isinf(result)),
q AS (SELECT analyte, count(*) n, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.5) med, quantile_cont(v, 0.75) q3
      FROM x GROUP BY analyte)
SELECT q.analyte, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.med) AS median, any_value(q.q3) AS q3,
       min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN x ON x.analyte IS NOT DISTINCT FROM q.analyte
GROUP BY q.analyte
"""

BINNED_BAR_MEANS_SQL = """
WITH x AS (SELECT depth_m AS xv, CASE WHEN isnan(result) THEN NULL ELSE result END AS y
           FROM measurements WHERE depth_m IS NOT NULL AND NOT isnan(depth_m)),
s AS (SELECT min(xv) mn, max(xv) mx FROM x),
e AS (SELECT k, CASE WHEN k = 0 THEN mn - 0.001 * (mx - mn) WHEN k = 10 THEN mx ELSE k * ((mx - mn) / 10.0) + mn END AS edge
      FROM s, range(0, 11) t(k)),
bins AS (SELECT CAST(lo.k + 1 AS INTEGER) AS bin, lo.edge AS lower, hi.edge AS upper FROM e lo JOIN e hi ON hi.k = lo.k + 1)
SELECT bin, lower, upper, count(x.xv) AS n, avg(x.y) AS mean_y
FROM bins LEFT JOIN x ON x.xv > bins.lower AND x.xv <= bins.upper
GROUP BY bin, lower, upper
"""

STACKED_BAR_SUMS_SQL = """
SELECT analyte, unit, sum(CASE WHEN isnan(result) THEN NULL ELSE result END) AS total, count(*) AS n
FROM measurements GROUP BY analyte, unit
"""

LINE_SERIES_DAILY_SQL = """
SELECT analyte, CAST(sampled_at AS DATE) AS day, count(*) AS n,
       min(CASE WHEN isnan(result) THEN NULL ELSE result END) AS y_min,
       max(CASE WHEN isnan(result) THEN NULL ELSE result END) AS y_max,
       avg(CASE WHEN isnan(result) THEN NULL ELSE result END) AS y_mean
FROM measurements WHERE sampled_at IS NOT NULL GROUP BY analyte, day
"""

SCATTER_DENSITY_GRID_SQL = """
WITH p AS (SELECT depth_m AS x, result AS y FROM measurements
           WHERE depth_m IS NOT NULL AND NOT isnan(depth_m) AND NOT isinf(depth_m)
             AND result IS NOT NULL AND NOT isnan(result) AND NOT isinf(result)),
s AS (SELECT min(x) xl, max(x) xh, min(y) yl, max(y) yh FROM p)
SELECT CASE WHEN xh = xl THEN 1 ELSE least(CAST(floor((x - xl) / ((xh - xl) / 50.0)) AS INTEGER) + 1, 50) END AS x_cell,
       CASE WHEN yh = yl THEN 1 ELSE least(CAST(floor((y - yl) / ((yh - yl) / 50.0)) AS INTEGER) + 1, 50) END AS y_cell,
       count(*) AS n
FROM p, s GROUP BY x_cell, y_cell
"""

REFERENCE_LINES_SQL = """
WITH v AS (
  SELECT 'result' AS column_name, CASE WHEN isnan(result) THEN NULL ELSE result END AS x FROM measurements
  UNION ALL SELECT 'detection_limit', CASE WHEN isnan(detection_limit) THEN NULL ELSE detection_limit END FROM measurements
  UNION ALL SELECT 'depth_m', CASE WHEN isnan(depth_m) THEN NULL ELSE depth_m END FROM measurements
  UNION ALL SELECT 'replicate', CAST(replicate AS DOUBLE) FROM measurements)
SELECT column_name, avg(x) AS mean, avg(x) - 3 * stddev_samp(x) AS lower, avg(x) + 3 * stddev_samp(x) AS upper
FROM v GROUP BY column_name
"""

OLS_TREND_BY_GROUP_SQL = """
WITH p AS (SELECT analyte, depth_m AS x, result AS y FROM measurements
           WHERE depth_m IS NOT NULL AND NOT isnan(depth_m) AND NOT isinf(depth_m)
             AND result IS NOT NULL AND NOT isnan(result) AND NOT isinf(result)),
g AS (SELECT analyte, count(*) n, regr_slope(y, x) slope, regr_intercept(y, x) intercept, var_pop(x) vx, var_pop(y) vy,
             corr(x, y) r FROM p GROUP BY analyte)
SELECT analyte, n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM g
"""

DEFAULT_CHART_AXES_SQL = """
WITH num AS (SELECT column_name, row_number() OVER (ORDER BY ordinal_position) AS k
             FROM information_schema.columns
             WHERE table_name = 'measurements'
               AND data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','FLOAT','DOUBLE','REAL')
                OR (table_name = 'measurements' AND data_type LIKE 'DECIMAL%'))
SELECT (SELECT column_name FROM num WHERE k = 1) AS x_column,
       coalesce((SELECT column_name FROM num WHERE k = 2), (SELECT column_name FROM num WHERE k = 1)) AS y_column
"""
