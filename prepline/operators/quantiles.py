"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` merges a value->count map of every distinct value
into one task, which does not survive a high-cardinality column on a large
table.  Here an order statistic is found by distributed selection:

1. one aggregate gives n, min and max per column;
2. each refinement pass histograms, per bracket that holds needed ranks, the values
   inside it into ``buckets`` equal-width buckets (one scan, a ``groupBy`` of
   (bracket, bucket) - the driver only reads the bucket counts) and narrows
   every rank's bracket to the bucket holding it;
3. once a bracket holds at most ``max_rows`` values (or a single distinct
   value), the rank is read exactly from a window over that bracket alone.

Quantiles use linear interpolation between the order statistics at
floor(p*(n-1)) and ceil(p*(n-1)), like ``percentile``.
"""

from __future__ import annotations

import math
import sys
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """Equal-width bucket of ``v`` between ``lo`` and ``hi``.  Infinities have buckets of their
    own, and ``lo`` and ``hi`` never share one, so every pass narrows its bracket."""
    low, high = F.greatest(lo, F.lit(-sys.float_info.max)), F.least(hi, F.lit(sys.float_info.max))
    width = high / F.lit(buckets) - low / F.lit(buckets)
    inside = F.when(width > 0, F.floor(F.try_divide(v - low, width))).when(v > low, F.lit(buckets)).otherwise(F.lit(0))
    return (F.when(v == F.lit(-math.inf), F.lit(-1)).when(v == F.lit(math.inf), F.lit(buckets))
            .otherwise(F.least(inside, F.lit(buckets - 1))).cast("int"))


def order_statistics(df: DataFrame, values: dict[str, Column], ranks: dict[str, set[int]], bounds: dict,
                     buckets: int = 1024, max_rows: int = 100_000) -> dict[tuple[str, int], float]:
    """{(name, rank): value} for 1-based ranks among the non-NULL values;
    ``bounds[name] = (count, min, max)``."""
    names = list(values)
    base = df.select(*[values[n].cast("double").alias(f"v{i}") for i, n in enumerate(names)])

    def inside(brackets: list[tuple]) -> DataFrame:
        """(t, v): the values in each bracket ``t``.  Brackets of a column never overlap, so a
        value is in one at most."""
        parts: dict[int, Column] = {}
        for t, (i, lo, hi, _) in enumerate(brackets):
            when = parts[i].when if i in parts else F.when
            parts[i] = when(F.col(f"v{i}").between(F.lit(lo), F.lit(hi)), F.lit(t))
        pairs = F.array(*[F.struct(t.alias("t"), F.col(f"v{i}").alias("v")) for i, t in parts.items()])
        return base.select(F.inline(pairs)).where(F.col("t").isNotNull())

    # Ranks with the same bracket (column index, lo, hi, values below) share its histogram and its rows.
    active: dict[tuple[str, int], tuple] = {}
    found: dict[tuple[str, int], float] = {}
    final: dict[tuple[str, int], tuple] = {}

    def sort_in(key: tuple[str, int], bracket: tuple, rows: int) -> None:
        if bracket[1] == bracket[2]:
            found[key] = bracket[1]
        else:
            (final if rows <= max_rows else active)[key] = bracket

    for i, n in enumerate(names):
        cnt, lo, hi = bounds[n]
        for r in sorted(ranks.get(n, ())):
            sort_in((n, r), (i, lo, hi, 0), cnt)
    while active:
        brackets = list(dict.fromkeys(active.values()))
        lo, hi = (F.array(*[F.lit(s[k]) for s in brackets])[F.col("t")] for k in (1, 2))
        hist = (inside(brackets).groupBy("t", bucket_of(F.col("v"), lo, hi, buckets).alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
        per: dict[tuple, list] = {}
        for h in sorted(hist, key=lambda h: h["b"]):
            per.setdefault(brackets[h["t"]], []).append(h)
        wide, active = active, {}
        for key, bracket in wide.items():
            below = bracket[3]
            for h in per[bracket]:
                if below + h["n"] >= key[1]:
                    sort_in(key, (bracket[0], h["lo"], h["hi"], below), h["n"])
                    break
                below += h["n"]
    if final:
        brackets = list(dict.fromkeys(final.values()))
        keys = {(brackets.index(s), key[1] - s[3]): key for key, s in final.items()}
        want = df.sparkSession.createDataFrame(list(keys), "t int, k bigint")
        # each window partition is one bracket of at most max_rows values
        w = Window.partitionBy("t").orderBy("v")
        ranked = inside(brackets).withColumn("k", F.row_number().over(w))
        for p in ranked.join(F.broadcast(want), ["t", "k"]).collect():
            found[keys[p["t"], p["k"]]] = p["v"]
    return found


def exact_quantiles(df: DataFrame, values: dict[str, Column], probs: list[float], bounds: dict[str, tuple] | None = None, **kw) -> dict[str, list]:
    """{name: [quantile per p]} by linear interpolation; None for a column
    without values.  ``bounds[name] = (count, min, max)`` saves a scan where they are known."""
    names = list(values)
    if bounds is None:
        counts = df.agg(*[e for i, n in enumerate(names) for e in (
            F.count(values[n]).alias(f"c{i}"), F.min(values[n].cast("double")).alias(f"mn{i}"),
            F.max(values[n].cast("double")).alias(f"mx{i}"))]).first()
        bounds = {n: (counts[f"c{i}"], counts[f"mn{i}"], counts[f"mx{i}"]) for i, n in enumerate(names)}
    ranks: dict[str, set[int]] = {}
    for n in names:
        cnt = bounds[n][0]
        if cnt:
            for p in probs:
                pos = p * (cnt - 1)
                ranks.setdefault(n, set()).update({math.floor(pos) + 1, math.ceil(pos) + 1})
    stats = order_statistics(df, {n: values[n] for n in ranks}, ranks, bounds, **kw) if ranks else {}
    out = {}
    for n in names:
        cnt = bounds[n][0]
        row = []
        for p in probs:
            if not cnt:
                row.append(None)
                continue
            pos = p * (cnt - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = stats[(n, lo + 1)], stats[(n, hi + 1)]
            row.append(a if lo == hi else (hi - pos) * a + (pos - lo) * b)
        out[n] = row
    return out


def quantile_report(df: DataFrame, columns: list[str], levels: list[float], **kw) -> DataFrame:
    """(column_name, p, value, n): the value at rank ceil(p*n) of each numeric column, counted
    from 1 in ascending order, so always a value of the column.  NULL and NaN are left out; a
    column without values gives no rows."""
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    counts = df.agg(*[F.struct(F.count(v), F.min(v), F.max(v)).alias(c) for c, v in values.items()]).first()
    bounds = {c: tuple(counts[c]) for c in columns if counts[c][0]}
    # Fractions of the decimal text keep ranks exact: 0.7 of 10 is 7.
    ranks = {c: {p: math.ceil(Fraction(str(p)) * n) for p in levels} for c, (n, _, _) in bounds.items()}
    found = order_statistics(df, {c: values[c] for c in bounds}, {c: set(r.values()) for c, r in ranks.items()}, bounds, **kw)
    rows = [(c, p, found[c, k], bounds[c][0]) for c, r in ranks.items() for p, k in r.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double, n bigint")


def quantile_row(df: DataFrame, values: dict[str, Column], probs: list[float], alias, **kw) -> DataFrame:
    """One-row DataFrame with an ``array<double>`` column ``alias(name)`` of the
    quantiles of each value expression."""
    q = exact_quantiles(df, values, probs, **kw)
    names = list(values)
    schema = ", ".join(f"`{alias(n)}` array<double>" for n in names)
    return df.sparkSession.createDataFrame([tuple(q[n] for n in names)], schema)


def grouped_quantiles(df: DataFrame, by: str, value: Column, probs: list[float], buckets: int = 1024,
                      max_rows: int = 100_000) -> DataFrame:
    """(by, n, q_0..q_k) exact quantiles of ``value`` per group, NULL group
    included, by the same distributed selection: every pass joins the (small,
    broadcast) table of brackets to the rows, so a group holding most rows is
    spread over all map tasks and reduced by partial aggregation; the driver only
    reads the largest bracket size to decide whether to narrow again."""
    base = df.select(F.col(by).alias("__g"), value.cast("double").alias("__v")).where(F.col("__v").isNotNull())
    stats = base.groupBy("__g").agg(F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__lo"),
                                    F.max("__v").alias("__hi"))
    ranks = []
    for p in probs:
        pos = F.lit(p) * (F.col("__n") - 1)
        ranks += [F.floor(pos) + 1, F.ceil(pos) + 1]
    targets = (stats.select("__g", "__n", "__lo", "__hi", F.explode(F.array_distinct(F.array(*ranks))).alias("__r"))
               .select("__g", "__r", "__lo", "__hi", F.lit(0).cast("bigint").alias("__below"),
                       F.col("__n").alias("__c")))
    targets = targets.checkpoint()

    def in_bracket(t: DataFrame) -> DataFrame:
        return base.join(t, base["__g"].eqNullSafe(t["__g"])).drop(t["__g"]).where(
            F.col("__v").between(F.col("__lo"), F.col("__hi")))

    while True:
        open_ = targets.where((F.col("__c") > max_rows) & (F.col("__lo") < F.col("__hi")))
        if open_.limit(1).count() == 0:
            break
        rows = in_bracket(open_).withColumn("__b", bucket_of(F.col("__v"), F.col("__lo"), F.col("__hi"), buckets))
        hist = rows.groupBy("__g", "__r", "__b").agg(
            F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__blo"), F.max("__v").alias("__bhi"),
            F.first("__below").alias("__below"))
        # at most ``buckets`` rows per (group, rank): small window partitions
        w = Window.partitionBy("__g", "__r").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
        picked = hist.where((F.col("__below") + F.col("__before") < F.col("__r"))
                            & (F.col("__r") <= F.col("__below") + F.col("__before") + F.col("__c")))
        narrowed = picked.select("__g", "__r", F.col("__blo").alias("__lo"), F.col("__bhi").alias("__hi"),
                                 (F.col("__below") + F.col("__before")).alias("__below"), "__c")
        done = targets.join(open_.select("__g", "__r"), (targets["__g"].eqNullSafe(open_["__g"]))
                            & (targets["__r"] == open_["__r"]), "left_anti")
        targets = done.unionByName(narrowed).checkpoint()

    # final: each bracket holds one distinct value or at most ``max_rows`` rows
    # (solved brackets are answered below, so their rows stay out of the window)
    rows = in_bracket(targets.where(F.col("__lo") < F.col("__hi")))
    w = Window.partitionBy("__g", "__r").orderBy("__v")
    exact = (rows.withColumn("__k", F.row_number().over(w))
             .where(F.col("__below") + F.col("__k") == F.col("__r"))
             .select("__g", "__r", "__v"))
    single = targets.where(F.col("__lo") == F.col("__hi")).select("__g", "__r", F.col("__lo").alias("__v"))
    values = exact.join(single.select("__g", "__r"), (exact["__g"].eqNullSafe(single["__g"]))
                        & (exact["__r"] == single["__r"]), "left_anti").unionByName(single)
    per = values.groupBy("__g").agg(F.map_from_entries(F.collect_list(F.struct("__r", "__v"))).alias("__m"))
    out = stats.join(per, stats["__g"].eqNullSafe(per["__g"]), "left").drop(per["__g"])
    cols = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        a, b = F.col("__m")[lo + 1], F.col("__m")[hi + 1]
        cols.append(F.when(lo == hi, a).otherwise((hi - pos) * a + (pos - lo) * b).alias(f"q{i}"))
    return out.select(F.col("__g").alias(by), F.col("__n").alias("n"), *cols)
