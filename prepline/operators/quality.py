"""Data-quality checks, the per-column report and ranked cleaning suggestions.

Checks run on the token-standardised table (missing tokens and NaN as NULL).
Each check is an aggregate; per-row work stays in JVM expressions except the
similarity ratio of typo candidates, which runs only on value pairs of small
columns (at most ``max_distinct`` distinct values) or on blocked candidate
pairs (``typo_candidates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.dates import parse_layout
from prepline.functions.numbers import decimal_places
from prepline.functions.similarity import edit_bound, may_reach, similarity
from prepline.functions.text import clean_text
from prepline.functions.tokens import standardize_missing
from prepline.functions.types import NUMERIC, category_of, is_float, string_columns
from prepline.operators.common import with_stats
from prepline.operators.profile import layout_aggs, layout_rows, numeric_aggs, numeric_rows, value_counts, value_type_shares


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _explode_structs(wide: DataFrame, structs) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


class Context:
    """Inputs shared by the checks of one table: the token-standardised table, the
    long pass of value counts over its string columns and the shares of dates and
    numbers among them.  With ``reuse=True`` the derived tables are checkpointed to
    the shared work folder once and every check reads them back, instead of each
    check re-scanning the table; dates and numbers are then tested on distinct values."""

    def __init__(self, df: DataFrame, reuse: bool = False):
        self.df = df
        self.std = standardize_missing(df)
        self.strings = string_columns(self.std)
        self.reuse = reuse
        self.numeric = [f.name for f in self.std.schema.fields if category_of(f.dataType) == NUMERIC]
        self._vc = None
        self._wide = None
        self._tests = None

    @property
    def wide(self) -> DataFrame:
        """One row from ONE scan: row count, NULL counts of every column, date-layout
        and number parse counts of string columns, mean/std/count of numeric columns."""
        if self._wide is None:
            std = self.std
            aggs = [F.count(F.lit(1)).alias("__rows")]
            aggs += [F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(std.columns)]
            if not self.reuse:
                aggs += layout_aggs(self.strings) + numeric_aggs(self.strings)
            for i, c in enumerate(self.numeric):
                v = F.col(c).cast("double")
                aggs += [F.avg(v).alias(f"__zm{i}"), F.stddev_pop(v).alias(f"__zs{i}"), F.count(v).alias(f"__zn{i}")]
            wide = std.agg(*aggs)
            self._wide = wide.checkpoint() if self.reuse else wide
        return self._wide

    @property
    def vc(self) -> DataFrame:
        if self._vc is None:
            vc = value_counts(self.std, self.strings)
            self._vc = vc.checkpoint() if self.reuse else vc
        return self._vc

    @property
    def tests(self) -> DataFrame:
        if self._tests is None:
            self._tests = value_type_shares(self.vc, self.strings, self.wide.first()["__rows"]).checkpoint()
        return self._tests

    @property
    def shares(self) -> DataFrame:
        return self.tests.drop("numeric_share") if self.reuse else layout_rows(self.wide, self.strings)

    @property
    def numeric_shares(self) -> DataFrame:
        if self.reuse:
            return self.tests.select("column_name", F.col("numeric_share").alias("share"))
        return numeric_rows(self.wide, self.strings)


def _ctx(df: DataFrame, ctx: Context | None) -> Context:
    if ctx is None:
        from prepline.session import checkpoint_root
        checkpoint_root(df.sparkSession)
        return Context(df)
    return ctx


# ------------------------------------------------------------------ missing

def missing_value_check(df: DataFrame, high_percent: float = 20.0, ctx: Context | None = None) -> DataFrame:
    """Per column with missing values: count, percent of rows (2 decimals), high flag."""
    ctx = _ctx(df, ctx)
    out = _explode_structs(ctx.wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("count"),
                 F.bround(F.try_divide(F.lit(100.0) * F.col(f"__m{i}"), F.col("__rows")), 2).alias("percent"))
        for i, c in enumerate(ctx.std.columns)])
    return out.where(F.col("count") > 0).withColumn("high", F.col("percent") > high_percent)


# ------------------------------------------------------------------ types

def type_suggestions(ctx: Context, threshold: float = 0.8) -> DataFrame:
    """(column_name, suggested_type, date_share, best_layout, numeric_share) for every
    string column; suggested_type NULL when neither test passes."""
    std, strings = ctx.std, ctx.strings
    if not strings:
        return _empty(std.sparkSession, "column_name string, suggested_type string, share double, "
                                        "best_layout string, numeric_share double")
    dates = ctx.shares.select("column_name", "best_layout", "share")
    nums = ctx.numeric_shares.withColumnRenamed("share", "numeric_share")
    # both sides hold one row per string column
    j = dates.join(F.broadcast(nums), "column_name")
    return j.select("column_name",
                    F.when(F.col("share") >= threshold, F.lit("datetime"))
                     .when(F.col("numeric_share") >= threshold, F.lit("numeric")).alias("suggested_type"),
                    "share", "best_layout", "numeric_share")


def type_mismatch_check(df: DataFrame, threshold: float = 0.8, ctx: Context | None = None) -> DataFrame:
    """String columns whose values look like dates or numbers, with the type to use."""
    ctx = _ctx(df, ctx)
    return (type_suggestions(ctx, threshold).where(F.col("suggested_type").isNotNull())
            .select("column_name", F.lit("string").alias("current_type"), "suggested_type"))


# ------------------------------------------------------------------ consistency

def case_variation_check(df: DataFrame, ctx: Context | None = None) -> DataFrame:
    """Groups of distinct values that differ only in case, per string column."""
    vc = _ctx(df, ctx).vc
    return (vc.groupBy("column_name", F.lower("value").alias("lower_value"))
            .agg(F.array_sort(F.collect_list("value")).alias("variants"))
            .withColumn("n_variants", F.size("variants"))
            .where(F.col("n_variants") >= 2))


def length_variation_check(df: DataFrame, dominant_share: float = 90.0, ctx: Context | None = None) -> DataFrame:
    """Per string column with more than one value length: dominant length and share."""
    vc = _ctx(df, ctx).vc
    by_len = vc.groupBy("column_name", F.length("value").alias("len")).agg(F.sum("n").alias("n"))
    per_col = by_len.groupBy("column_name").agg(
        F.max_by("len", F.struct(F.col("n"), -F.col("len"))).alias("dominant_length"),
        F.max("n").alias("__top"), F.sum("n").alias("__total"), F.count(F.lit(1)).alias("n_lengths"))
    return (per_col.where(F.col("n_lengths") > 1)
            .select("column_name", F.col("dominant_length").cast("int"),
                    F.bround(F.lit(100.0) * F.col("__top") / F.col("__total"), 2).alias("dominant_percent"),
                    F.col("n_lengths").cast("int"))
            .withColumn("varies", F.col("dominant_percent") < dominant_share))


def decimal_places_check(df: DataFrame, dominant_share: float = 90.0) -> DataFrame:
    """Distribution of decimal places per float column over finite values."""
    floats = [f.name for f in df.schema.fields if is_float(f.dataType)]
    if not floats:
        return _empty(df.sparkSession, "column_name string, decimals int, n bigint, percent double, "
                                       "dominant boolean, varies boolean")
    finite = lambda c: F.when(~F.isnan(F.col(c)) & (F.abs(F.col(c)) != F.lit(float("inf"))), F.col(c))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite(c).alias("v")) for c in floats])).alias("s")
    ).select("s.*").where(F.col("v").isNotNull())
    dist = long.groupBy("column_name", decimal_places(F.col("v")).alias("decimals")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name")
    # at most a few dozen rows per column: the window partitions are tiny
    out = (dist.withColumn("__total", F.sum("n").over(w))
           .withColumn("__kinds", F.count(F.lit(1)).over(w))
           .withColumn("__rank", F.row_number().over(w.orderBy(F.desc("n"), F.asc("decimals"))))
           .withColumn("percent", F.bround(F.lit(100.0) * F.col("n") / F.col("__total"), 2)))
    out = out.withColumn("__dom_pct", F.max(F.when(F.col("__rank") == 1, F.col("percent"))).over(w))
    return out.select("column_name", "decimals", "n", "percent", (F.col("__rank") == 1).alias("dominant"),
                      ((F.col("__kinds") > 1) & (F.col("__dom_pct") < dominant_share)).alias("varies"))


def _partly_dates(ctx: Context, threshold: float) -> list:
    """Shares of the date columns in which some values fail: at most one row per column."""
    if not ctx.strings:
        return []
    return [r for r in ctx.shares.where(F.col("share") >= threshold).collect()
            if r["nonnull"] and 0 < r["parsed_nonnull"] < r["nonnull"]]


def date_format_check(df: DataFrame, threshold: float = 0.8, examples: int = 5,
                      ctx: Context | None = None) -> DataFrame:
    """For string columns judged to hold dates: parse share of non-NULL values under
    the best layout and up to ``examples`` failing values.

    The date/no-date decision is a one-row-per-column aggregate collected to the
    driver; the failing examples then come from one bounded ``limit`` per date
    column, so no group of values is gathered into a single task."""
    ctx = _ctx(df, ctx)
    std, spark = ctx.std, df.sparkSession
    schema = ("column_name string, best_layout string, success_percent double, failed_count bigint, "
              "failed_examples array<string>")
    decided = _partly_dates(ctx, threshold)
    if not decided:
        return _empty(spark, schema)
    stats = spark.createDataFrame(
        [(r["column_name"], r["best_layout"], 100.0 * r["parsed_nonnull"] / r["nonnull"],
          r["nonnull"] - r["parsed_nonnull"]) for r in decided],
        "column_name string, best_layout string, success_percent double, failed_count bigint")
    samples = None
    for r in decided:
        c = F.col(r["column_name"])
        part = (std.where(c.isNotNull() & parse_layout(c, r["best_layout"]).isNull())
                .select(F.lit(r["column_name"]).alias("column_name"), c.alias("value")).limit(examples))
        samples = part if samples is None else samples.unionByName(part)
    ex = samples.groupBy("column_name").agg(F.collect_list("value").alias("failed_examples"))
    return stats.join(ex, "column_name", "left").select(
        "column_name", "best_layout", "success_percent", "failed_count",
        F.coalesce("failed_examples", F.array().cast("array<string>")).alias("failed_examples"))


def column_consistency(df: DataFrame, threshold: float = 0.8, ctx: Context | None = None) -> DataFrame:
    """One verdict per column: first of case, length, decimal, date-format variation."""
    spark = df.sparkSession
    ctx = _ctx(df, ctx)
    case = case_variation_check(df, ctx=ctx).select("column_name").distinct().withColumn("__case", F.lit(True))
    length = (length_variation_check(df, ctx=ctx).where("varies").select("column_name")
              .withColumn("__len", F.lit(True)))
    dec = (decimal_places_check(df).where("varies").select("column_name").distinct()
           .withColumn("__dec", F.lit(True)))
    date = spark.createDataFrame([(r["column_name"], True) for r in _partly_dates(ctx, threshold)],
                                 "column_name string, __date boolean")
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, __pos int")
    j = cols
    # every side holds at most one row per column
    for side in (case, length, dec, date):
        j = j.join(F.broadcast(side), "column_name", "left")
    issue = (F.when(F.col("__case"), F.lit("case_variation"))
             .when(F.col("__len"), F.lit("length_variation"))
             .when(F.col("__dec"), F.lit("decimal_variation"))
             .when(F.col("__date"), F.lit("date_format_variation")))
    return j.select("column_name", issue.isNull().alias("consistent"), issue.alias("issue_type"), "__pos")


# ------------------------------------------------------------------ typos

def potential_typos(df: DataFrame, max_distinct: int = 100, threshold: float = 0.8,
                    min_length: int = 3, ctx: Context | None = None) -> DataFrame:
    """Similar value pairs in string columns with 1..max_distinct distinct values.

    Values are ranked by count (descending, ties by text); every pair within such
    a column is at most max_distinct*(max_distinct-1)/2 pairs, checked first by a
    native length bound and then by the similarity ratio."""
    vc = _ctx(df, ctx).vc
    small = (vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("__d"))
             .where(F.col("__d") <= max_distinct).select("column_name"))
    # one row per string column on the broadcast side
    ranked = vc.join(F.broadcast(small), "column_name").where(F.length("value") >= min_length)
    return _pairs(ranked, threshold)


def _pairs(ranked: DataFrame, threshold: float, on: list[str] | None = None, times: int = 1) -> DataFrame:
    """Scored pairs (value1 ranked before value2: higher count, ties by text) whose first value
    occurs at least ``times`` as often as the second."""
    a = ranked.select("column_name", *(on or []), F.col("value").alias("value1"), F.col("n").alias("count1"))
    b = ranked.select("column_name", *(on or []), F.col("value").alias("value2"), F.col("n").alias("count2"))
    before = (F.col("count1") > F.col("count2")) | (
        (F.col("count1") == F.col("count2")) & (F.col("value1") < F.col("value2")))
    before &= F.col("count1") >= F.lit(times) * F.col("count2")
    pairs = (a.join(b, ["column_name", *(on or [])]).where(before)
             .where(may_reach(F.col("value1"), F.col("value2"), threshold)))
    if on:
        pairs = pairs.select("column_name", "value1", "value2", "count1", "count2").dropDuplicates(
            ["column_name", "value1", "value2"])
    pairs = pairs.where(edit_bound(F.col("value1"), F.col("value2"), threshold))
    scored = pairs.withColumn("similarity", similarity(F.col("value1"), F.col("value2")))
    return scored.where(F.col("similarity") >= threshold).select(
        "column_name", "value1", "value2", "count1", "count2", "similarity")


def typo_candidates(df: DataFrame, exclude: tuple[str, ...] = (), threshold: float = 0.8,
                    min_length: int = 3) -> DataFrame:
    """Similar value pairs in string columns of any distinct count."""
    std = standardize_missing(df)
    cols = [c for c in string_columns(std) if c not in exclude]
    return similar_values(value_counts(std, cols), threshold, min_length)


def similar_values(counts: DataFrame, threshold: float = 0.8, min_length: int = 3, times: int = 1) -> DataFrame:
    """Similar pairs among the values of ``counts`` (column_name, value, n), without an
    all-pairs comparison.

    Prefix filtering on character tokens: a value is the set of tokens
    (character, occurrence number).  Every character of a matching block is a
    shared token, so ratio >= t needs at least t*(la+lb)/2 shared tokens, and a
    partner's length is at least t/(2-t)*la.  With tokens ordered by how rarely
    they occur in the column, two values sharing that many tokens must share
    one of their first ``la - need + 1`` tokens; only values sharing such a
    prefix token are compared.  Rare tokens make small blocks, and the exact
    ratio is computed on every candidate, so the result holds every pair with
    ratio >= t and no other."""
    vc = counts.where(F.length("value") >= min_length)
    chars = vc.select("column_name", "value", "n",
                      F.posexplode(F.split(F.col("value"), "")).alias("pos", "ch"))
    occ = Window.partitionBy("column_name", "value", "ch").orderBy("pos")  # one value's characters
    tokens = chars.withColumn("token", F.concat(F.col("ch"), F.lit("#"), F.row_number().over(occ).cast("string")))
    freq = tokens.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("__tf"))
    la = F.length("value")
    partner = F.ceil(F.lit(threshold / (2 - threshold)) * la - F.lit(1e-9))
    need = F.ceil(F.lit(threshold / 2) * (la + partner) - F.lit(1e-9))
    per_value = Window.partitionBy("column_name", "value").orderBy("__tf", "token")
    prefix = (tokens.join(freq, ["column_name", "token"])
              .withColumn("__k", F.row_number().over(per_value))
              .where(F.col("__k") <= la - need + 1)
              .select("column_name", "value", "n", F.col("token").alias("gram")))
    return _pairs(prefix, threshold, on=["gram"], times=times)


def typo_corrections(df: DataFrame, columns: list[str], threshold: float = 0.8, times: int = 10) -> DataFrame:
    """Rare misspellings in category columns, each with its best correction: the most similar
    value that occurs at least ``times`` as often (ties: the more frequent, then by text).

    Values are compared lower-cased and with clean spacing, so spellings that differ only in
    these count as one.  The result can be turned into value-mapping rules."""
    counts = (value_counts(standardize_missing(df.select(*columns)), columns).where(F.col("value").isNotNull())
              .groupBy("column_name", F.lower(clean_text(F.col("value"))).alias("value")).agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("similarity")).alias("s"), (-F.col("count1")).alias("n"), F.col("value1"))).alias("best")
    return (similar_values(counts, threshold, times=times)
            .groupBy("column_name", F.col("value2").alias("value"), F.col("count2").alias("value_rows")).agg(best)
            .select("column_name", "value", "value_rows", F.col("best.value1").alias("correction"),
                    (-F.col("best.n")).alias("correction_rows"), (-F.col("best.s")).alias("similarity")))


# ------------------------------------------------------------------ findings by section

def _duplicates(ctx: Context) -> DataFrame:
    rows = ctx.std.groupBy(*ctx.std.columns).agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("count")).where("count > 0")
    return total.select(F.lit(None).cast("string").alias("column_name"), "count",
                        F.bround(F.lit(100.0) * F.col("count") / F.col("rows"), 2).alias("percent"))


# The work of each section, done only when it is asked for.
SECTIONS = {
    "missing_values": lambda ctx: missing_value_check(ctx.df, ctx=ctx),
    "format_issues": lambda ctx: type_mismatch_check(ctx.df, ctx=ctx),
    "outliers": lambda ctx: zscore_outlier_check(ctx.df, ctx=ctx),
    "duplicates": _duplicates,
}


def findings_by_section(df: DataFrame, sections: tuple[str, ...] = tuple(SECTIONS)) -> DataFrame:
    """(section, column_name, count, percent, suggested_type) of the chosen sections."""
    fields = {"column_name": "string", "count": "bigint", "percent": "double", "suggested_type": "string"}
    ctx, out = Context(df), _empty(df.sparkSession, "section string, " + ", ".join(f"{n} {t}" for n, t in fields.items()))
    for section in sections:
        found = SECTIONS[section](ctx)
        out = out.union(found.select(F.lit(section), *[
            (F.col(n) if n in found.columns else F.lit(None)).cast(t) for n, t in fields.items()]))
    return out


# ------------------------------------------------------------------ outliers

def zscore_outlier_check(df: DataFrame, min_values: int = 10, z: float = 3.0,
                         high_percent: float = 5.0, ctx: Context | None = None) -> DataFrame:
    """Per numeric column with more than ``min_values`` present values, the count of
    values more than ``z`` population standard deviations from the mean.

    Two passes: the one-row statistics aggregate (shared with the other checks),
    broadcast to every task, then a counting aggregate; no per-column shuffle."""
    ctx = _ctx(df, ctx)
    num = ctx.numeric
    if not num:
        return _empty(df.sparkSession, "column_name string, count bigint, percent double, high boolean")
    base = ctx.std.select(*[F.col(c).cast("double").alias(c) for c in num])
    stats = ctx.wide.select(*[F.col(f"__z{k}{i}") for i in range(len(num)) for k in ("m", "s", "n")])
    j = with_stats(base, stats)
    counts = j.agg(*[F.count_if((F.col(f"__zs{i}") > 0) &
                                (F.abs(F.col(c) - F.col(f"__zm{i}")) / F.col(f"__zs{i}") > z)).alias(f"__o{i}")
                     for i, c in enumerate(num)],
                   *[F.first(F.col(f"__zn{i}")).alias(f"__zn{i}") for i in range(len(num))])
    out = _explode_structs(counts, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__o{i}").alias("count"), F.col(f"__zn{i}").alias("n"))
        for i, c in enumerate(num)])
    return (out.where((F.col("n") > min_values) & (F.col("count") > 0))
            .select("column_name", "count", F.bround(F.lit(100.0) * F.col("count") / F.col("n"), 2).alias("percent"))
            .withColumn("high", F.col("percent") > high_percent))


# ------------------------------------------------------------------ report

def quality_report(df: DataFrame, ctx: Context | None = None) -> tuple[DataFrame, DataFrame]:
    """(per-column issue table, one-row summary).  The checks share one context
    whose derived tables are checkpointed once."""
    spark = df.sparkSession
    if ctx is None:
        from prepline.session import checkpoint_root
        checkpoint_root(spark)
        ctx = Context(df, reuse=True)
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, __pos int")
    miss = missing_value_check(df, ctx=ctx).select("column_name", F.col("percent").alias("missing_percent"),
                                          F.col("high").alias("__hm"))
    types = type_mismatch_check(df, ctx=ctx).select("column_name", "suggested_type")
    cons = column_consistency(df, ctx=ctx).select("column_name", "issue_type")
    typo = potential_typos(df, ctx=ctx).select("column_name").distinct().withColumn("__typo", F.lit(True))
    outl = zscore_outlier_check(df, ctx=ctx).select("column_name", F.col("percent").alias("outlier_percent"),
                                           F.col("high").alias("__ho"))
    j = cols
    for side in (miss, types, cons, typo, outl):  # each at most one row per column
        j = j.join(F.broadcast(side), "column_name", "left")
    flags = {
        "high_missing": F.coalesce(F.col("__hm"), F.lit(False)),
        "type_issue": F.col("suggested_type").isNotNull(),
        "consistency_issue": F.col("issue_type").isNotNull(),
        "typo_issue": F.coalesce(F.col("__typo"), F.lit(False)),
        "high_outliers": F.coalesce(F.col("__ho"), F.lit(False)),
    }
    report = j.select("column_name", "missing_percent", "suggested_type", "issue_type", "outlier_percent",
                      *[v.alias(k) for k, v in flags.items()], "__pos")
    report = report.withColumn("issue_count", sum(F.col(k).cast("int") for k in flags).cast("int"))
    report = report.withColumn("critical", F.col("high_missing") | F.col("consistency_issue"))
    report = report.orderBy("__pos")
    summary = report.drop("__pos").agg(F.count_if(F.col("issue_count") > 0).alias("columns_with_issues"),
                         F.sum("issue_count").cast("bigint").alias("total_issues"),
                         F.count_if("critical").alias("critical_issues"))
    return report, summary


PRIORITY_RANK = {"high": 1, "medium": 2, "low": 3}
CATEGORY_RANK = {"missing_values": 1, "data_type": 2, "consistency": 3, "typos": 4, "outliers": 5}


def cleaning_suggestions(df: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Ranked suggestions derived from the per-column issue table (high priority
    first; then missing values, data type, consistency, typos, outliers; then
    column position).  Built from the report so no check runs twice."""
    if report is None:
        report, _ = quality_report(df)
    r = report
    miss = r.where(F.col("missing_percent").isNotNull()).select(
        "column_name", "__pos", F.lit("missing_values").alias("type"),
        F.when(F.col("missing_percent") > 50, "high").when(F.col("missing_percent") > 20, "medium")
         .otherwise("low").alias("priority"),
        F.when(F.col("missing_percent") > 50, "drop_column").when(F.col("missing_percent") > 20, "handle_missing")
         .otherwise("standardize_missing").alias("action"))
    types = r.where("type_issue").select("column_name", "__pos", F.lit("data_type").alias("type"),
                                         F.lit("high").alias("priority"), F.lit("convert_type").alias("action"))
    cons = r.where("consistency_issue").select(
        "column_name", "__pos", F.lit("consistency").alias("type"), F.lit("medium").alias("priority"),
        F.when(F.col("issue_type") == "case_variation", "standardize_case")
         .when(F.col("issue_type") == "decimal_variation", "standardize_decimals")
         .otherwise("check_consistency").alias("action"))
    typo = r.where("typo_issue").select("column_name", "__pos", F.lit("typos").alias("type"),
                                        F.lit("medium").alias("priority"), F.lit("review_typos").alias("action"))
    outl = r.where(F.col("outlier_percent").isNotNull()).select(
        "column_name", "__pos", F.lit("outliers").alias("type"),
        F.when(F.col("outlier_percent") > 10, "medium").otherwise("low").alias("priority"),
        F.when(F.col("outlier_percent") > 10, "handle_outliers").otherwise("review_outliers").alias("action"))
    allx = miss.unionByName(types).unionByName(cons).unionByName(typo).unionByName(outl)
    pr = F.create_map(*[x for k, v in PRIORITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    cr = F.create_map(*[x for k, v in CATEGORY_RANK.items() for x in (F.lit(k), F.lit(v))])
    # at most five rows per column: one ranking window over them is bounded by the column count
    w = Window.orderBy(pr[F.col("priority")], cr[F.col("type")], F.col("__pos"))
    return allx.select(F.row_number().over(w).cast("int").alias("rank"), "priority", "type", "column_name", "action")


# ------------------------------------------------------------------ per-source checks

def missing_by_source(mapped: DataFrame, columns: list[str], source: str = "file_id") -> DataFrame:
    """(source, column_name, rows, missing, missing_percent) over mapped rows: how
    much of each target column each source file leaves empty.  One unpivot and a
    partially aggregated ``groupBy``; a source holding most rows costs one
    record per task before the shuffle."""
    long = mapped.select(source, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("miss")) for c in columns])).alias("s"))
    g = long.groupBy(source, "s.column_name").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_if("s.miss").alias("missing"))
    return g.select(source, "column_name", "rows", "missing",
                    (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_percent"))


def code_name_conflicts(df: DataFrame, code: str, name: str) -> DataFrame:
    """Codes whose cleaned names disagree: code trimmed and upper-cased, name
    trimmed, inner white space collapsed and lower-cased, missing tokens out.
    (code, n_names, names sorted, rows).  Distinct (code, name) pairs are counted
    first, so the per-code list holds distinct names only."""
    std = standardize_missing(df)
    c = F.upper(clean_text(F.col(code)))
    n = F.lower(clean_text(F.col(name)))
    pairs = (std.where(F.col(code).isNotNull() & F.col(name).isNotNull())
             .groupBy(c.alias("code"), n.alias("name")).agg(F.count(F.lit(1)).alias("rows"))
             .where((F.col("code") != "") & (F.col("name") != "")))
    g = pairs.groupBy("code").agg(F.count(F.lit(1)).alias("n_names"),
                                  F.array_sort(F.collect_list("name")).alias("names"),
                                  F.sum("rows").alias("rows"))
    return g.where(F.col("n_names") > 1).select(F.col("code").alias(code), "n_names", "names", "rows")
