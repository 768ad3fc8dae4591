"""Column profiling.

Two plan shapes do the work:

* the *wide pass*: one ``agg`` holding every decomposable metric of every column
  (counts, min/max, mean, std, lengths, parse shares).  Partial aggregation runs
  in each map task, so only one small row per task crosses the shuffle;
* the *long pass*: string-cast values unpivoted to ``(column_name, value)`` and
  counted with ``groupBy``, partially aggregated before the shuffle.  Modes, case
  groups and length histograms read from it.

Exact distinct counts take each column by itself, so that a task never holds the
values of all columns at once.

Per-column results are reshaped from the one-row aggregate with ``explode`` of
an array of structs, so the plan stays lazy and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.dates import LAYOUT_NAMES, maybe_date, parse_layout
from prepline.functions.numbers import is_strict_number
from prepline.functions.tokens import is_missing, present
from prepline.functions.types import (DATETIME, NUMERIC, category_of, is_float,
                                      type_name)
from prepline.operators.common import with_stats
from prepline.operators.quantiles import quantile_row



def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.lit(100.0) * num / den)


def column_categories(df: DataFrame) -> DataFrame:
    """(column_name, position, category) from the declared schema."""
    spark = df.sparkSession
    rows = [(f.name, i + 1, category_of(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, category string")


def shape_summary(df: DataFrame) -> DataFrame:
    """One row: row count, column count, first ten column names."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(names)).cast("bigint").alias("columns"),
        F.array(*[F.lit(n) for n in names[:10]]).cast("array<string>").alias("first_columns"))


def equal_value(df: DataFrame, name: str) -> Column:
    """A present value for counting (NULL when missing).

    Doubles fold -0.0 into 0.0 and NaN into NULL, matching numeric equality."""
    c = F.col(name)
    return F.when(c == 0, F.lit(0.0)).otherwise(present(df, name)) if is_float(df.schema[name].dataType) else c


def value_text(df: DataFrame, name: str) -> Column:
    """Exact text of a present value (NULL when missing)."""
    return equal_value(df, name).cast("string")


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Long pass: (column_name, value, n) for every present value of the columns."""
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_text(df, c).alias("value")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: list[str] | None = None, few: Collection[str] = ()) -> DataFrame:
    """(column_name, unique) exact distinct present values per column.

    Every column has a scan and an aggregate of its own, on values of its own type: no
    text is made of numbers and times, and memory is that of one column.  Only columns
    known to hold ``few`` different values share a scan."""
    def value(name: str) -> Column:
        nested = isinstance(df.schema[name].dataType, (T.ArrayType, T.MapType, T.StructType))
        return (value_text if nested else equal_value)(df, name).alias("value")

    def count(name: str) -> DataFrame:
        values = df.select(value(name)).where(F.col("value").isNotNull())
        return values.distinct().agg(F.count(F.lit(1)).alias("unique")).select(F.lit(name).alias("column_name"), "unique")

    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, unique bigint")
    together = [c for c in columns if c in few]
    counts = [count(c) for c in columns if c not in few]
    if together:
        found = df.agg(*[F.count_distinct(value(c)).alias(c) for c in together])
        counts.append(found.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("unique")) for c in together]))))
    return reduce(DataFrame.union, counts)


def _stats_aggs(df: DataFrame, quantiles: str) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        p = f"__{i}_"
        aggs.append(F.count_if(is_missing(df, f.name)).alias(p + "missing"))
        cat = category_of(f.dataType)
        if cat == NUMERIC:
            v = present(df, f.name).cast("double")
            aggs += [F.min(v).alias(p + "min"), F.max(v).alias(p + "max"), F.avg(v).alias(p + "mean"),
                     F.stddev_samp(v).alias(p + "std"),
                     F.count_if(v == 0).alias(p + "zeros"), F.count_if(v < 0).alias(p + "neg")]
        elif cat == DATETIME:
            v = F.col(f.name).cast("timestamp_ntz")
            aggs += [F.min(v).alias(p + "tmin"), F.max(v).alias(p + "tmax")]
        elif isinstance(f.dataType, T.StringType):
            ln = F.length(F.col(f.name))
            aggs += [F.min(ln).alias(p + "lmin"), F.max(ln).alias(p + "lmax"), F.avg(ln).alias(p + "lavg"),
                     F.count_if(F.col(f.name) == "").alias(p + "empty")]
    return aggs


def _full_stats(df: DataFrame, quantiles: str = "exact", unique: dict[str, int] | None = None, few: Collection[str] = ()) -> DataFrame:
    """One row per column with every statistic (internal superset of both layouts).
    ``unique`` gives distinct counts that are known already, ``few`` is as in ``distinct_counts``.
    Medians come from distributed exact selection (or a sketch with
    ``quantiles='approx'``), joined as one more single-row table."""
    wide = df.agg(*_stats_aggs(df, quantiles))
    num = [(i, f.name) for i, f in enumerate(df.schema.fields) if category_of(f.dataType) == NUMERIC]
    if num:
        if quantiles == "exact":
            # One row: its counts and limits also start the search for the medians.
            row = wide.toArrow()
            wide = df.sparkSession.createDataFrame(row, wide.schema)
            figure = lambda i, name: row[f"__{i}_{name}"][0].as_py()
            bounds = {n: (row["__rows"][0].as_py() - figure(i, "missing"), figure(i, "min"), figure(i, "max")) for i, n in num}
            med = quantile_row(df, {n: present(df, n) for _, n in num}, [0.5], lambda n: n, bounds=bounds)
            med = med.select(*[F.col(f"`{n}`").alias(f"__{i}_median") for i, n in num])
        else:
            med = df.agg(*[F.array(F.percentile_approx(present(df, n).cast("double"), 0.5, 10000).cast("double"))
                           .alias(f"__{i}_median") for i, n in num])
        wide = with_stats(wide, med)
    rows = F.col("__rows")
    structs = []
    for i, f in enumerate(df.schema.fields):
        p = f"__{i}_"
        cat = category_of(f.dataType)
        missing = F.col(p + "missing")
        num = cat == NUMERIC
        ts = cat == DATETIME
        st = isinstance(f.dataType, T.StringType)
        tmin, tmax = (F.col(p + "tmin"), F.col(p + "tmax")) if ts else (_null("timestamp_ntz"), _null("timestamp_ntz"))
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(cat).alias("category"), F.lit(type_name(f.dataType)).alias("data_type"),
            rows.alias("count"), missing.alias("missing"),
            _pct(missing, rows).alias("missing_percent"),
            (F.col(p + "min") if num else _null("double")).alias("min"),
            (F.col(p + "max") if num else _null("double")).alias("max"),
            (F.col(p + "mean") if num else _null("double")).alias("mean"),
            (F.col(p + "median")[0] if num else _null("double")).alias("median"),
            (F.col(p + "std") if num else _null("double")).alias("std"),
            (F.col(p + "zeros") if num else _null("bigint")).alias("zeros"),
            (_pct(F.col(p + "zeros"), rows) if num else _null("double")).alias("zeros_percent"),
            (F.col(p + "neg") if num else _null("bigint")).alias("negatives"),
            (_pct(F.col(p + "neg"), rows) if num else _null("double")).alias("negatives_percent"),
            tmin.alias("min_time"), tmax.alias("max_time"),
            (F.expr(f"timestampdiff(DAY, `{p}tmin`, `{p}tmax`)").cast("bigint") if ts else _null("bigint")).alias("range_days"),
            (F.col(p + "lmin") if st else _null("int")).alias("min_length"),
            (F.col(p + "lmax") if st else _null("int")).alias("max_length"),
            (F.col(p + "lavg") if st else _null("double")).alias("avg_length"),
            (F.col(p + "empty") if st else _null("bigint")).alias("empty_strings"),
            (_pct(F.col(p + "empty"), rows - missing) if st else _null("double")).alias("empty_percent"),
        ))
    per_col = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    unique = unique or {}
    uniq = distinct_counts(df, [c for c in df.columns if c not in unique], few)
    if unique:
        uniq = uniq.union(df.sparkSession.createDataFrame(list(unique.items()), uniq.schema))
    # One row per column on each side: the join input is bounded by the column count.
    return (per_col.join(F.broadcast(uniq), "column_name", "left")
            .withColumn("unique", F.coalesce(F.col("unique"), F.lit(0)).cast("bigint"))
            .withColumn("unique_percent", _pct(F.col("unique"), F.col("count"))))


def column_statistics(df: DataFrame, quantiles: str = "exact") -> DataFrame:
    """Per column: rows, missing and distinct counts and shares, plus numeric,
    datetime or text statistics by the column's category.

    ``quantiles='approx'`` swaps the exact median for a sketch on very large tables.
    """
    s = _full_stats(df, quantiles)
    return s.select("column_name", "category", "count", "missing", "missing_percent", "unique",
                    "unique_percent", "min", "max", "mean", "median", "std", "zeros", "zeros_percent",
                    "negatives", "negatives_percent", "min_time", "max_time", "range_days",
                    "min_length", "max_length", "avg_length", "empty_strings", "empty_percent")


def column_stats_snapshot(df: DataFrame, quantiles: str = "exact", unique: dict[str, int] | None = None, few: Collection[str] = ()) -> DataFrame:
    """Column statistics stored after each cleaning step and exported.  ``unique`` gives
    distinct counts that are known already; columns of ``few`` different values are counted
    in one scan."""
    s = _full_stats(df, quantiles, unique, few)
    return s.select(
        "column_name", "data_type", (F.col("count") - F.col("missing")).alias("non_null_count"),
        F.col("missing").alias("missing_count"), "missing_percent",
        F.col("unique").alias("unique_count"), "min", "max", "mean", "median",
        F.col("std").alias("std_dev"), "min_time", "max_time", "range_days",
        "min_length", "max_length", "avg_length")


# ---------------------------------------------------------------- type inference

def _best_layout_struct(shares: list[Column]) -> Column:
    """max share, ties to the earlier layout: greatest of (share, -index)."""
    return F.greatest(*[F.struct(s.alias("share"), F.lit(-k).alias("neg_k"))
                        for k, s in enumerate(shares)])


def layout_aggs(columns: list[str], prefix: str = "__d") -> list[Column]:
    """Aggregates behind ``layout_rows``: non-NULL count and per-layout parse
    counts of each column (layouts tried only on text with a date outline)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"{prefix}{i}_nn"))
        outline = maybe_date(F.col(c))
        for k, layout in enumerate(LAYOUT_NAMES):
            aggs.append(F.count(F.when(outline, parse_layout(F.col(c), layout))).alias(f"{prefix}{i}_{k}"))
    return aggs


def layout_rows(wide: DataFrame, columns: list[str], rows_col: str = "__rows", prefix: str = "__d") -> DataFrame:
    """(column_name, best_layout, share, nonnull, parsed_nonnull) from a one-row
    aggregate holding ``layout_aggs``; share is over all rows (NULL rows fail) and
    parsed_nonnull is for the best layout (ties to the earlier layout)."""
    layouts = F.array(*[F.lit(x) for x in LAYOUT_NAMES])
    structs = []
    for i, c in enumerate(columns):
        counts = [F.col(f"{prefix}{i}_{k}") for k in range(len(LAYOUT_NAMES))]
        best = _best_layout_struct([F.coalesce(F.try_divide(cnt, F.col(rows_col)), F.lit(0.0)) for cnt in counts])
        best_k = -best["neg_k"]
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.element_at(layouts, best_k + 1).alias("best_layout"),
            best["share"].alias("share"),
            F.col(f"{prefix}{i}_nn").alias("nonnull"),
            F.element_at(F.array(*counts), best_k + 1).alias("parsed_nonnull")))
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def value_type_shares(counts: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """What ``layout_rows`` returns, and numeric_share, for string columns given by their value
    counts (column_name, value, n): each distinct value is tested once, however often it occurs."""
    value, n = F.col("value"), F.col("n")
    outline = maybe_date(value)
    tested = counts.groupBy("column_name").agg(
        F.sum(n).alias("nonnull"), F.sum(F.when(is_strict_number(value), n)).alias("numbers"),
        F.array(*[F.coalesce(F.sum(F.when(F.when(outline, parse_layout(value, x)).isNotNull(), n)), F.lit(0))
                  for x in LAYOUT_NAMES]).alias("parsed"))
    zeros = F.array(*[F.lit(0).cast("bigint")] * len(LAYOUT_NAMES))
    names = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    share = lambda c: F.coalesce(F.try_divide(c, F.lit(rows)), F.lit(0.0)).cast("double")
    # One row per column; array_position finds the first, so ties go to the earlier layout.
    most = names.join(tested, "column_name", "left").withColumn("parsed", F.coalesce("parsed", zeros)) \
                .withColumn("top", F.array_max("parsed"))
    layouts = F.array(*[F.lit(x) for x in LAYOUT_NAMES])
    return most.select("column_name", F.element_at(layouts, F.array_position("parsed", F.col("top")).cast("int")).alias("best_layout"),
                       share(F.col("top")).alias("share"), F.coalesce("nonnull", F.lit(0)).alias("nonnull"),
                       F.col("top").alias("parsed_nonnull"), share(F.col("numbers")).alias("numeric_share"))


def date_layout_shares(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, best_layout, share, nonnull, parsed_nonnull) for string columns."""
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, best_layout string, share double, nonnull bigint, parsed_nonnull bigint")
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *layout_aggs(columns))
    return layout_rows(wide, columns)


def infer_date_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per column: timestamp columns pass, numbers never, text when one layout
    parses at least ``threshold`` of all rows."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    shares = date_layout_shares(df, strings).select(
        "column_name", "best_layout", "share", (F.col("share") >= threshold).alias("is_date"))
    spark = df.sparkSession
    others = [(f.name, None, None, category_of(f.dataType) == DATETIME)
              for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    fixed = spark.createDataFrame(others, "column_name string, best_layout string, share double, is_date boolean")
    return shares.unionByName(fixed)


def numeric_aggs(columns: list[str], prefix: str = "__n") -> list[Column]:
    return [F.count_if(F.coalesce(is_strict_number(F.col(c)), F.lit(False))).alias(f"{prefix}{i}")
            for i, c in enumerate(columns)]


def numeric_rows(wide: DataFrame, columns: list[str], rows_col: str = "__rows", prefix: str = "__n") -> DataFrame:
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.try_divide(F.col(f"{prefix}{i}"), F.col(rows_col)), F.lit(0.0)).cast("double").alias("share"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")


def numeric_shares(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, share) of all rows that read as a plain number."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, share double")
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *numeric_aggs(columns))
    return numeric_rows(wide, columns)


def infer_numeric_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per column: numeric columns pass, text when at least ``threshold`` of all rows
    read as numbers, timestamps never."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    shares = numeric_shares(df, strings).select(
        "column_name", "share", (F.col("share") >= threshold).alias("is_numeric"))
    others = [(f.name, None, category_of(f.dataType) == NUMERIC)
              for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    fixed = df.sparkSession.createDataFrame(others, "column_name string, share double, is_numeric boolean")
    return shares.unionByName(fixed)


# ---------------------------------------------------------------- patterns, sketches

def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows counted by the list of columns missing together (table order)."""
    flags = F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in df.columns])
    pattern = F.filter(flags, lambda x: x.isNotNull())
    return (df.select(pattern.alias("missing_columns"))
            .groupBy("missing_columns").agg(F.count(F.lit(1)).alias("rows"))
            .select("missing_columns", F.size("missing_columns").alias("missing_count"), "rows"))


QUANTILE_LEVELS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_quantiles(df: DataFrame, levels: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """(column_name, p, value, n) per numeric column: sketch quantiles with rank
    error about n/accuracy, exact n.  One aggregate for all columns."""
    levels = levels or QUANTILE_LEVELS
    cols = [f.name for f in df.schema.fields if category_of(f.dataType) == NUMERIC]
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        aggs += [F.percentile_approx(v, levels, accuracy).alias(f"__{i}_q"), F.count(v).alias(f"__{i}_n")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"),
                        F.element_at(F.col(f"__{i}_q"), k + 1).alias("value"), F.col(f"__{i}_n").alias("n"))
               for i, c in enumerate(cols) for k, p in enumerate(levels)]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct): HyperLogLog++ per column, one aggregate,
    memory fixed by ``rsd`` whatever the data size."""
    aggs = [F.approx_count_distinct(value_text(df, c) if is_float(df.schema[c].dataType) else F.col(c), rsd)
            .alias(f"__{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(df.columns)])).alias("s")).select("s.*")


# ---------------------------------------------------------------- duplicates

def duplicate_row_count(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows (NULL equals NULL), duplicate_rows."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.agg(F.sum("__n").cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"), "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"))


def duplicate_check(df: DataFrame, id_column: str) -> DataFrame:
    """rows, exact duplicates (all columns) and content duplicates (all columns but
    the id), in two shuffles: the second runs on the already de-duplicated rows."""
    content = [c for c in df.columns if c != id_column]
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    by_content = exact.groupBy(*content).agg(F.sum("__n").alias("__n"))
    a = exact.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_all"))
    b = by_content.agg(F.count(F.lit(1)).alias("distinct_content"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return with_stats(a, b).select(
        rows.alias("rows"),
        (rows - F.col("distinct_all")).cast("bigint").alias("exact_duplicates"),
        (rows - F.col("distinct_content")).cast("bigint").alias("content_duplicates"),
        F.bround(F.when(rows > 0, F.lit(100.0) * (rows - F.col("distinct_all")) / rows), 2).alias("duplicate_percent"))
