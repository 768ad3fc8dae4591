"""Cleaning operators: imputation, format correction, outliers, duplicates,
rounding, value mapping.

Statistics come from one-row aggregates attached to the rows by a broadcast of
that single row, so every operator is two passes at most (fit, apply) and stays
lazy.  Outlier removal over several columns is sequential by definition (each
column is judged on the survivors of the previous one); every other step fits
all of its columns in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.dates import as_text, parse_any
from prepline.functions.numbers import shortest_text, strict_double
from prepline.functions.tokens import is_missing, present
from prepline.functions.types import NUMERIC, TEXT, category_of, is_float
from prepline.operators.common import side_by_side, with_stats
from prepline.operators.quantiles import quantile_row

TEXT_FILL = "N/A"
# Hashes of repeated keys that every task may hold (about 16 bytes each).
MOST_REPEATED = 2_000_000


def _present(df: DataFrame, c: str) -> Column:
    return present(df, c)


# ------------------------------------------------------------------ missing values

def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a value (not NULL, not NaN) in every selected column."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the most frequent non-NULL value of each column (ties: smallest text).

    Counted per (column, value) with partial aggregation, then reduced per column
    with ``min_by`` - no group is gathered into one task."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("column_name").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))
    return modes.agg(*[F.max(F.when(F.col("column_name") == c, F.col("mode"))).alias(c) for c in columns])


def impute(df: DataFrame, columns: list[str], method: str, custom_value: str | None = None) -> DataFrame:
    """Fill missing values of ``columns`` in place.

    Numeric columns: ``mean``/``median`` of present values, ``zero`` -> 0,
    ``custom`` -> the custom value read as a number (an unreadable value is an
    error rather than a mixed-type column), ``mode`` -> most frequent value.
    Text columns: ``zero`` -> '0', ``custom`` -> the custom text, ``mode`` -> most
    frequent text, anything else -> 'N/A'.  Datetime columns are left as they are
    except for ``mode``.  ``drop`` removes rows missing any of the columns.
    """
    if method == "drop":
        return drop_missing(df, columns)
    kinds = {c: category_of(df.schema[c].dataType) for c in columns}
    num = [c for c in columns if kinds[c] == NUMERIC]
    if method not in ("mean", "median", "zero", "custom", "mode"):
        if num:
            raise ValueError(f"unknown imputation method {method!r} for numeric columns")
    if method == "custom" and num:
        try:
            float(custom_value)
        except (TypeError, ValueError):
            raise ValueError(f"custom value {custom_value!r} is not a number") from None
    stats = None
    if method == "mean" and num:
        stats = df.agg(*[F.avg(_present(df, c).cast("double")).alias(f"__fill_{c}") for c in num])
    elif method == "median" and num:
        med = quantile_row(df, {c: _present(df, c) for c in num}, [0.5], lambda c: f"__med_{c}")
        stats = med.select(*[F.col(f"__med_{c}")[0].alias(f"__fill_{c}") for c in num])
    elif method == "mode":
        stats = column_modes(df, columns).select(*[F.col(c).alias(f"__fill_{c}") for c in columns])
    base = with_stats(df, stats) if stats is not None else df
    out = []
    for f in df.schema.fields:
        c = f.name
        col = F.col(c)
        if c not in columns:
            out.append(col)
            continue
        kind = kinds[c]
        missing = is_missing(df, c)
        if method == "mode":
            fill = F.col(f"__fill_{c}").try_cast(f.dataType) if kind != TEXT else F.col(f"__fill_{c}")
        elif kind == NUMERIC:
            fill = {"mean": None, "median": None, "zero": F.lit(0.0),
                    "custom": F.lit(float(custom_value)) if method == "custom" else None}[method]
            fill = F.col(f"__fill_{c}") if fill is None else fill
        elif kind == TEXT and isinstance(f.dataType, T.StringType):
            fill = {"zero": F.lit("0"), "custom": F.lit(custom_value)}.get(method, F.lit(TEXT_FILL))
        else:
            out.append(col)
            continue
        out.append(F.when(missing, fill.cast(f.dataType)).otherwise(col).alias(c))
    return base.select(*out)


# ------------------------------------------------------------------ format correction

def correct_formats(df: DataFrame, date_columns: list[str], numeric_columns: list[str]) -> DataFrame:
    """Date text -> timestamp (first accepted layout), number text -> double (plain
    decimal or inf); unreadable values become NULL.  Adds boolean change flags
    ``__changed_<column>``: the typed value is present and its canonical text
    differs from the input text."""
    out = []
    flags = []
    for f in df.schema.fields:
        c = f.name
        col = F.col(c)
        if c in date_columns:
            v = parse_any(col.cast("string"))
            flags.append((v.isNotNull() & ~as_text(v).eqNullSafe(col.cast("string"))).alias(f"__changed_{c}"))
            out.append(v.alias(c))
        elif c in numeric_columns:
            v = strict_double(col.cast("string"))
            flags.append((v.isNotNull() & ~shortest_text(v).eqNullSafe(col.cast("string"))).alias(f"__changed_{c}"))
            out.append(v.alias(c))
        else:
            out.append(col)
    return df.select(*out, *flags)


# ------------------------------------------------------------------ outliers

def outlier_stats(df: DataFrame, columns: list[str], methods: tuple[str, ...] = ("zscore", "iqr")) -> DataFrame:
    """One row: n, mean, population and sample std of the present values of each column and,
    where ``methods`` has 'iqr', q1 and q3 (linear interpolation, by distributed selection)."""
    aggs = []
    for c in columns:
        v = _present(df, c).cast("double")
        aggs += [F.count(v).alias(f"__n_{c}"), F.avg(v).alias(f"__mean_{c}"),
                 F.stddev_pop(v).alias(f"__sp_{c}"), F.stddev_samp(v).alias(f"__ss_{c}")]
    if "iqr" not in methods:
        return df.agg(*aggs)
    quartiles = quantile_row(df, {c: _present(df, c) for c in columns}, [0.25, 0.75], lambda c: f"__q_{c}")
    return side_by_side(df.agg(*aggs), quartiles)


def _limits(c: str, method: str, z: float = 3.0, k: float = 1.5) -> tuple[Column, Column, Column]:
    """(is_outlier(x), lower, upper) over the stats columns of ``c``.

    z-score: outlier when |x-mean| > z*population std (std 0: none); the
    reported/capping limits are mean -/+ z*sample std.  IQR: limits
    q1-k*iqr, q3+k*iqr; outlier outside them."""
    x = F.col(c)
    if method == "zscore":
        mean, sp, ss = F.col(f"__mean_{c}"), F.col(f"__sp_{c}"), F.col(f"__ss_{c}")
        is_out = (sp > 0) & (F.abs(x - mean) > F.lit(z) * sp)
        return is_out, mean - F.lit(z) * ss, mean + F.lit(z) * ss
    if method == "iqr":
        q1, q3 = F.col(f"__q_{c}")[0], F.col(f"__q_{c}")[1]
        lo, hi = q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)
        return (x < lo) | (x > hi), lo, hi
    raise ValueError(f"unknown outlier method {method!r}")


def _enough(c: str, min_values: int) -> Column:
    return F.col(f"__n_{c}") >= min_values


def outlier_bounds(df: DataFrame, columns: list[str], methods=("zscore", "iqr"),
                   min_values: int = 3) -> DataFrame:
    """(column_name, method, n, lower, upper, outliers, percent) per column and method."""
    stats = outlier_stats(df, columns)
    base = with_stats(df.select(*[_present(df, c).cast("double").alias(c) for c in columns]), stats)
    aggs, structs = [], []
    for c in columns:
        for m in methods:
            is_out, lo, hi = _limits(c, m)
            aggs.append(F.count_if(F.col(c).isNotNull() & is_out).alias(f"__o_{c}_{m}"))
            aggs += [F.first(lo).alias(f"__lo_{c}_{m}"), F.first(hi).alias(f"__hi_{c}_{m}")]
        aggs.append(F.first(F.col(f"__n_{c}")).alias(f"__n_{c}"))
    counted = base.agg(*aggs)
    for c in columns:
        for m in methods:
            n = F.col(f"__n_{c}")
            structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("method"), n.alias("n"),
                                    F.col(f"__lo_{c}_{m}").alias("lower"), F.col(f"__hi_{c}_{m}").alias("upper"),
                                    F.col(f"__o_{c}_{m}").alias("outliers"),
                                    F.try_divide(F.lit(100.0) * F.col(f"__o_{c}_{m}"), n).alias("percent")))
    out = counted.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    return out.where(F.col("n") >= min_values)


def remove_outliers(df: DataFrame, columns: list[str], method: str = "zscore", min_values: int = 3) -> DataFrame:
    """Drop rows whose value is an outlier, column by column; each column is judged
    on the rows the previous columns left.  Missing values never drop a row."""
    out = df
    for c in columns:
        stats = outlier_stats(out, [c], (method,))
        j = with_stats(out, stats)
        is_out, _, _ = _limits(c, method)
        keep = ~(_enough(c, min_values) & F.coalesce(~is_missing(out, c) & is_out, F.lit(False)))
        out = j.where(keep).select(*out.columns)
    return out


def cap_outliers(df: DataFrame, columns: list[str], method: str = "zscore", min_values: int = 3,
                 suffix: str = "") -> DataFrame:
    """Values beyond the limits become the limits (mean -/+ 3 sample std, or IQR
    fences); missing values and columns with too few values stay."""
    stats = outlier_stats(df, columns, (method,))
    j = with_stats(df, stats)
    repl = {}
    for c in columns:
        _, lo, hi = _limits(c, method)
        x = F.col(c)
        # infinite values leave no mean or deviation, and so no limits
        capped = F.when(F.isnan(lo) | F.isnan(hi), x).otherwise(F.least(F.greatest(x, lo), hi))
        repl[c] = F.when(_enough(c, min_values) & ~is_missing(df, c), capped).otherwise(x).cast(df.schema[c].dataType)
    cols = [F.col(c) for c in df.columns] if suffix else []
    if suffix:
        return j.select(*cols, *[repl[c].alias(c + suffix) for c in columns])
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in df.columns])


def replace_outliers(df: DataFrame, columns: list[str], method: str = "zscore", replace_with: str = "mean",
                     min_values: int = 3, suffix: str = "") -> DataFrame:
    """Outlier values replaced by the mean or median of the column's non-outlier
    values (a second aggregate over the first one's limits)."""
    stats = outlier_stats(df, columns, (method,))
    j = with_stats(df, stats)
    flags = {}
    for c in columns:
        is_out, _, _ = _limits(c, method)
        flags[c] = F.coalesce(~is_missing(df, c) & is_out, F.lit(False)) & _enough(c, min_values)
    flagged = j.select("*", *[flags[c].alias(f"__out_{c}") for c in columns])
    kept = {c: F.when(~F.col(f"__out_{c}"), _present(df, c).cast("double")) for c in columns}
    if replace_with == "mean":
        repl_stats = flagged.agg(*[F.avg(kept[c]).alias(f"__r_{c}") for c in columns])
    else:
        med = quantile_row(flagged, kept, [0.5], lambda c: f"__rm_{c}")
        repl_stats = med.select(*[F.col(f"__rm_{c}")[0].alias(f"__r_{c}") for c in columns])
    k = with_stats(flagged, repl_stats)
    repl = {c: F.when(F.col(f"__out_{c}"), F.col(f"__r_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType)
            for c in columns}
    if suffix:
        return k.select(*[F.col(c) for c in df.columns], *[repl[c].alias(c + suffix) for c in columns])
    return k.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in df.columns])


# ------------------------------------------------------------------ duplicates, rounding

def keep_first(df: DataFrame, keys: list[str] | None, order_by: list[str]) -> DataFrame:
    """One row per group of rows equal on ``keys`` (all columns when None; NULL
    equals NULL): the first by ``order_by``.

    Counting a hash of the keys finds the rows whose keys may occur again.  Only these are
    grouped; the others stay where they are, neither shuffled nor sorted.  Different keys with
    the same hash are just grouped too.  Above ``MOST_REPEATED`` such hashes all rows are.

    ``min_by`` over a struct is a partial aggregate: each map task keeps one row
    per key before the shuffle, so a hot key costs one row per task, not a
    sort of all its rows."""
    keys = list(keys) if keys else list(df.columns)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    order = F.struct(*[F.col(c) for c in order_by])
    hashed = F.xxhash64(*keys)
    repeated = df.groupBy(hashed.alias("__hash")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash")
    single = None
    if repeated.count() <= MOST_REPEATED:
        single = df.join(F.broadcast(repeated), hashed == F.col("__hash"), "left_anti")
        df = df.join(F.broadcast(repeated), hashed == F.col("__hash"), "left_semi")
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("__first"))
    first = picked.select(*[F.col(c) if c in keys else F.col(f"__first.{c}").alias(c) for c in df.columns])
    return first if single is None else single.union(first)


def round_half_even(df: DataFrame, columns: list[str], decimals: int) -> DataFrame:
    """x -> rint(x * 10^d) / 10^d in double precision (halves to even); NULL and NaN
    stay.  Adds ``__changed_<column>`` flags (real changes only)."""
    scale = F.lit(10.0 ** decimals)
    out, flags = [], []
    for f in df.schema.fields:
        c = f.name
        if c in columns:
            r = (F.rint(F.col(c) * scale) / scale).cast(f.dataType)
            out.append(r.alias(c))
            flags.append((~is_missing(df, c) & (r != F.col(c))).alias(f"__changed_{c}"))
        else:
            out.append(F.col(c))
    return df.select(*out, *flags)


# ------------------------------------------------------------------ value mapping

def value_mapping_rules(rules: DataFrame) -> DataFrame:
    """Winning rule per (column_name, from_value): largest rule_id; rules with a
    NULL side are ignored."""
    return (rules.where(F.col("from_value").isNotNull() & F.col("to_value").isNotNull())
            .groupBy("column_name", "from_value")
            .agg(F.max_by("to_value", "rule_id").alias("to_value")))


def apply_value_mapping(df: DataFrame, rules: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace values equal to a winning from_value (exact text) by its to_value.

    One left join per mapped column against that column's rules; the rules side
    is broadcast when its counted size allows, otherwise both sides shuffle and
    AQE splits skewed values."""
    winners = value_mapping_rules(rules)
    names = [r["column_name"] for r in winners.select("column_name").distinct().collect()]
    targets = [c for c in (columns or df.columns) if c in names and c in df.columns]
    out = df
    for c in targets:
        side = winners.where(F.col("column_name") == c).select(
            F.col("from_value").alias(f"__from_{c}"), F.col("to_value").alias(f"__to_{c}"))
        out = (out.join(side, out[c] == side[f"__from_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"__to_{c}"), F.col(c)))
               .drop(f"__from_{c}", f"__to_{c}"))
    return out
