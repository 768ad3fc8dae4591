"""Aggregates behind common charts.

The drawing itself is left to the caller; each function returns the data a
plot shows, reduced on the cluster so its size depends on bins and groups, not
on table rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepline.functions.tokens import present
from prepline.functions.types import DATETIME, NUMERIC, category_of
from prepline.operators.common import with_stats
from prepline.operators.quantiles import grouped_quantiles

INF = float("inf")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def histogram(df: DataFrame, x: str, color: str | None = None, bins: int = 20) -> DataFrame:
    """(bin, color, bin_lower, bin_upper, n): equal-width bins over min..max of the
    finite values; the maximum falls in the last bin; all in bin 1 when min = max."""
    base = df.select(_finite(F.col(x).cast("double")).alias("__x"),
                     *([F.col(color)] if color else [])).where(F.col("__x").isNotNull())
    stats = base.agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
    j = with_stats(base, stats)
    w = (F.col("__hi") - F.col("__lo")) / F.lit(bins)
    b = (F.when(F.col("__hi") == F.col("__lo"), F.lit(1))
         .otherwise(F.least(F.floor((F.col("__x") - F.col("__lo")) / w) + 1, F.lit(bins)))).cast("int")
    keys = [b.alias("bin")] + ([F.col(color)] if color else [])
    g = j.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.first("__lo").alias("__lo"), F.first("__hi").alias("__hi"))
    w2 = (F.col("__hi") - F.col("__lo")) / F.lit(bins)
    return g.select("bin", *([color] if color else []),
                    (F.col("__lo") + (F.col("bin") - 1) * w2).alias("bin_lower"),
                    (F.col("__lo") + F.col("bin") * w2).alias("bin_upper"), "n")


def value_counts(df: DataFrame, x: str, color: str | None = None) -> DataFrame:
    """(x, color, n): rows per value of a text or time column, NULL a value of its own."""
    return df.groupBy(*dict.fromkeys([x, color or x])).agg(F.count(F.lit(1)).alias("n"))


def box_stats(df: DataFrame, y: str, by: str, color: str | None = None, tolerance: float = 0.0) -> DataFrame:
    """Per group, and colour where given: n, q1, median, q3 (linear interpolation), whiskers
    (most extreme values inside the 1.5*IQR fences) and the count of values outside them.
    Values within ``tolerance`` of a fence, relative to it, count as inside."""
    keys = list(dict.fromkeys([by, color or by]))
    # The keys as one value that is never NULL, whatever they hold.
    base = df.select(F.struct(*keys).alias("__key"), _finite(F.col(y).cast("double")).alias("__y")).where(F.col("__y").isNotNull())
    # exact quartiles by distributed selection: a category holding most rows is
    # spread over all tasks instead of one task's value map
    q = grouped_quantiles(base, "__key", F.col("__y"), [0.25, 0.5, 0.75])
    q = q.select(F.col("__key").alias("__g"), "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fence = 1.5 * (F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - fence, F.col("q3") + fence
    q = q.withColumn("__lo", lo - F.abs(lo) * tolerance).withColumn("__hi", hi + F.abs(hi) * tolerance)
    # one row per group on the small side
    w = base.join(q, F.col("__key") == F.col("__g")).groupBy("__g").agg(
        F.min(F.when(F.col("__y") >= F.col("__lo"), F.col("__y"))).alias("lower_whisker"),
        F.max(F.when(F.col("__y") <= F.col("__hi"), F.col("__y"))).alias("upper_whisker"),
        F.count_if((F.col("__y") < F.col("__lo")) | (F.col("__y") > F.col("__hi"))).alias("outliers"),
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"))
    return w.select(*[F.col("__g")[k].alias(k) for k in keys], "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def binned_means(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Mean y in ``bins`` equal-width right-closed bins of x; empty bins kept.
    Edges from min to max, the first edge lowered by 0.1 % of the range."""
    base = df.select(present(df, x).cast("double").alias("__x"), present(df, y).cast("double").alias("__y")) \
             .where(F.col("__x").isNotNull())
    stats = base.agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    j = with_stats(base, stats)
    width = (F.col("__mx") - F.col("__mn")) / F.lit(bins)

    def edge(k):
        """e(k) = min + k*width (as an evenly spaced grid), e(bins) = max, and e(0)
        lowered by 0.1 % of the range so the minimum falls in bin 1."""
        return (F.when(k == 0, F.col("__mn") - F.lit(0.001) * (F.col("__mx") - F.col("__mn")))
                .when(k == bins, F.col("__mx"))
                .otherwise(k * width + F.col("__mn")))

    # bin k holds e(k-1) < x <= e(k): one plus the number of inner edges below x
    b = F.lit(1) + sum((F.col("__x") > edge(F.lit(k))).cast("int") for k in range(1, bins))
    g = j.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg("__y").alias("mean_y"))
    spark = df.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = with_stats(frame, stats)
    frame = frame.select("bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))
    # both sides are at most ``bins`` rows
    return frame.join(F.broadcast(g), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_y")


def stacked_sums(df: DataFrame, x: str, color: str, y: str) -> DataFrame:
    """(x, color, total, n): sum of present y and rows per pair."""
    return df.groupBy(x, color).agg(F.sum(present(df, y)).alias("total"), F.count(F.lit(1)).alias("n"))


def daily_series(df: DataFrame, series: str, ts: str, y: str) -> DataFrame:
    """Per series and calendar day: n, min, max, mean of present y."""
    v = present(df, y)
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.col(series), F.to_date(F.col(ts)).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("y_min"), F.max(v).alias("y_max"),
                 F.avg(v).alias("y_mean")))


def line_means(df: DataFrame, x: str, y: str, color: str | None = None) -> DataFrame:
    """(x, color, n, y_mean): mean of present y at every value of x, for a line over a number
    or category axis; x without a y is left out."""
    v = present(df, y)
    return df.groupBy(*dict.fromkeys([x, color or x])).agg(F.count(v).alias("n"), F.avg(v).alias("y_mean")).where(
        F.col(x).isNotNull() & (F.col("n") > 0))


def density_grid(df: DataFrame, x: str, y: str, cells: int = 50) -> DataFrame:
    """Counts of points in a cells x cells grid over the finite (x, y) points."""
    base = df.select(_finite(F.col(x).cast("double")).alias("__x"), _finite(F.col(y).cast("double")).alias("__y")) \
             .where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    stats = base.agg(F.min("__x").alias("__xl"), F.max("__x").alias("__xh"),
                     F.min("__y").alias("__yl"), F.max("__y").alias("__yh"))
    j = with_stats(base, stats)

    def cell(v, lo, hi):
        return (F.when(F.col(hi) == F.col(lo), F.lit(1))
                .otherwise(F.least(F.floor((F.col(v) - F.col(lo)) / ((F.col(hi) - F.col(lo)) / F.lit(cells))) + 1,
                                   F.lit(cells)))).cast("int")
    return j.groupBy(cell("__x", "__xl", "__xh").alias("x_cell"), cell("__y", "__yl", "__yh").alias("y_cell")) \
            .agg(F.count(F.lit(1)).alias("n"))


def reference_lines(df: DataFrame, columns: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """(column_name, mean, lower, upper): mean -/+ k sample std per numeric column."""
    cols = columns or [f.name for f in df.schema.fields if category_of(f.dataType) == NUMERIC]
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        aggs += [F.avg(v).alias(f"__m{i}"), F.stddev_samp(v).alias(f"__s{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("mean"),
                        (F.col(f"__m{i}") - F.lit(k) * F.col(f"__s{i}")).alias("lower"),
                        (F.col(f"__m{i}") + F.lit(k) * F.col(f"__s{i}")).alias("upper"))
               for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def ols_trend(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Least-squares line of y on x per group (regr_* aggregates, one pass)."""
    xv, yv = _finite(F.col(x).cast("double")), _finite(F.col(y).cast("double"))
    base = df.select(F.col(by), xv.alias("__x"), yv.alias("__y")).where(
        F.col("__x").isNotNull() & F.col("__y").isNotNull())
    g = base.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg("__x").alias("__mx"), F.avg("__y").alias("__my"),
                             F.covar_pop("__x", "__y").alias("__cxy"),
                             F.var_pop("__x").alias("__vx"), F.var_pop("__y").alias("__vy"))
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0)
    slope = F.try_divide(F.col("__cxy"), F.col("__vx"))
    r2 = F.try_divide(F.col("__cxy") * F.col("__cxy"), F.col("__vx") * F.col("__vy"))
    return g.select(by, "n", F.when(ok, slope).alias("slope"),
                    F.when(ok, F.col("__my") - slope * F.col("__mx")).alias("intercept"),
                    F.when(ok & (F.col("__vy") > 0), r2).alias("r2"))


def default_axes(df: DataFrame) -> DataFrame:
    """First numeric column as x, the second (or the first again) as y."""
    num = [f.name for f in df.schema.fields if category_of(f.dataType) == NUMERIC]
    x = num[0] if num else None
    y = num[1] if len(num) > 1 else x
    return df.sparkSession.createDataFrame([(x, y)], "x_column string, y_column string")


def chart_data(df: DataFrame, kind: str, x: str, y: str | None = None, color: str | None = None) -> DataFrame:
    """The data behind one chart, by kind.

    histogram (bins of a numeric x, else rows per value; optional colour); box (y per x
    and colour, or x alone); bar (binned means of y when x is numeric with more than 20
    distinct values, else sums of y per x and colour); line (daily series of y per colour
    over timestamp x, else means of y per x and colour); scatter (density grid of x and
    y).  Every kind but histogram and box needs y."""
    if kind == "histogram":
        return histogram(df, x, color) if category_of(df.schema[x].dataType) == NUMERIC else value_counts(df, x, color)
    if kind == "box":
        return box_stats(df, y, x, color) if y else box_stats(df.withColumn("__all", F.lit("all")), x, "__all", color)
    if y is None:
        raise ValueError(f"chart kind {kind!r} needs a y column")
    if kind == "bar":
        numeric = category_of(df.schema[x].dataType) == NUMERIC
        if numeric and df.select(x).distinct().limit(21).count() > 20:
            return binned_means(df, x, y)
        return stacked_sums(df, x, color or x, y)
    if kind == "line":
        if category_of(df.schema[x].dataType) != DATETIME:
            return line_means(df, x, y, color)
        return daily_series(df.withColumn("__all", F.lit("all")), color or "__all", x, y)
    if kind == "scatter":
        return density_grid(df, x, y)
    raise ValueError(f"unknown chart kind {kind!r}")
