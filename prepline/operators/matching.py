"""Header templates and header matching.

Targets come from a header template: the headers of its sheet named exactly
'Target header', in ordinal order.  Source headers are matched to targets by a
cascade - exact text, then case-insensitive, then normalised similarity - per
file, as relational joins over a (file_id, ordinal, header) catalogue, so
thousands of files map in one job.  The similarity ratio is computed once per
distinct (normalised source, normalised target) pair; the target side is a
template (fixed size), broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepline.functions.similarity import similarity
from prepline.functions.text import format_identifier, normalize_header
from prepline.operators.common import with_stats

TARGET_SHEET = "Target header"
MSG_MISSING = "Template is missing required sheets: Target header"
MSG_EMPTY = "Target header sheet is empty"
MSG_VALID = "Template file is valid"


# ------------------------------------------------------------------ templates

def validate_templates(templates: DataFrame) -> DataFrame:
    """(template_id, valid, message, target_count, chosen) per template."""
    sheet = F.col("sheet_name") == TARGET_SHEET
    g = templates.groupBy("template_id").agg(
        F.count_if(sheet).alias("__sheet_rows"),
        F.count_if(sheet & F.col("header").isNotNull()).alias("__targets"))
    valid = F.col("__targets") > 0
    out = g.select("template_id", valid.alias("valid"),
                   F.when(F.col("__sheet_rows") == 0, MSG_MISSING).when(~valid, MSG_EMPTY).otherwise(MSG_VALID)
                   .alias("message"),
                   F.when(valid, F.col("__targets")).otherwise(F.lit(0)).cast("bigint").alias("target_count"))
    first = out.where("valid").agg(F.min("template_id").alias("__chosen"))
    return (with_stats(out, first)
            .select("template_id", "valid", "message", "target_count",
                    F.coalesce(F.col("template_id") == F.col("__chosen"), F.lit(False)).alias("chosen")))


def target_headers(templates: DataFrame) -> DataFrame:
    """(ordinal, header): non-NULL headers of the chosen template's target sheet."""
    chosen = (templates.where((F.col("sheet_name") == TARGET_SHEET) & F.col("header").isNotNull())
              .agg(F.min("template_id").alias("template_id")))
    t = templates.where((F.col("sheet_name") == TARGET_SHEET) & F.col("header").isNotNull())
    return t.join(F.broadcast(chosen), "template_id").select("ordinal", "header")


# ------------------------------------------------------------------ matching steps

def source_headers(headers: DataFrame) -> DataFrame:
    """Catalogue rows with a non-NULL header, one per (file_id, ordinal)."""
    return headers.where(F.col("header").isNotNull()).dropDuplicates(["file_id", "ordinal"]) \
                  .select("file_id", "ordinal", "header")


def normalized_headers(headers: DataFrame) -> DataFrame:
    """(header, normalized) per distinct non-NULL header text."""
    return (headers.where(F.col("header").isNotNull()).select("header").distinct()
            .select("header", normalize_header(F.col("header")).alias("normalized")))


def template_rows(targets: DataFrame, limit: int = 100_000) -> list:
    """The target template's rows on the driver.  A template is a small
    configuration table (one row per target column); the size is checked."""
    rows = targets.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"a header template with more than {limit} targets is not supported")
    return rows


def _with_each(df: DataFrame, rows: list, schema: list[tuple[str, str]]) -> DataFrame:
    """Every row of ``df`` paired with each of ``rows`` (a template-sized list),
    by exploding a literal array: no join, no shuffle."""
    structs = [F.struct(*[F.lit(r[i]).cast(t).alias(n) for i, (n, t) in enumerate(schema)]) for r in rows]
    if not structs:
        return df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in schema]).where(F.lit(False))
    return df.select("*", F.explode(F.array(*structs)).alias("__t")).select(
        *[F.col(c) for c in df.columns], *[F.col(f"__t.{n}").alias(n) for n, _ in schema])


def similarity_scores(headers: DataFrame, targets: DataFrame) -> DataFrame:
    """(source_norm, target_norm, score) for every distinct non-empty normalised
    source header and distinct normalised target."""
    s = (headers.where(F.col("header").isNotNull()).select(normalize_header(F.col("header")).alias("source_norm"))
         .where(F.col("source_norm") != "").distinct())
    t = template_rows(targets.select(normalize_header(F.col("header")).alias("target_norm")).distinct())
    pairs = _with_each(s, t, [("target_norm", "string")])
    return pairs.select("source_norm", "target_norm",
                        similarity(F.col("source_norm"), F.col("target_norm")).alias("score"))


def exact_match(headers: DataFrame, targets: DataFrame) -> DataFrame:
    t = targets.select(F.col("header").alias("target")).distinct()
    src = source_headers(headers)
    return src.join(t, src["header"] == t["target"]).select("file_id", "ordinal", "header", "target")


def _ci_targets(targets: DataFrame) -> DataFrame:
    """Per lower-cased form, the target with the largest ordinal."""
    return targets.groupBy(F.lower("header").alias("__low")).agg(F.max_by("header", "ordinal").alias("target"))


def case_insensitive_match(headers: DataFrame, targets: DataFrame) -> DataFrame:
    t = _ci_targets(targets)
    src = source_headers(headers)
    return (src.join(t, F.lower(src["header"]) == t["__low"])
            .select("file_id", "ordinal", "header", "target"))


def _fuzzy_candidates(targets: DataFrame) -> DataFrame:
    """Targets collapsed by normalised form: position of the first, text of the last."""
    return (targets.groupBy(normalize_header(F.col("header")).alias("target_norm"))
            .agg(F.min("ordinal").alias("position"), F.max_by("header", "ordinal").alias("target")))


def best_fuzzy(headers: DataFrame, targets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(source_norm, target, score) best candidate per distinct normalised source
    header with score >= threshold (ties to the earlier candidate)."""
    cand = _fuzzy_candidates(targets)
    s = (headers.where(F.col("header").isNotNull()).select(normalize_header(F.col("header")).alias("source_norm"))
         .where(F.col("source_norm") != "").distinct())
    pairs = _with_each(s, template_rows(cand.select("target_norm", "position", "target")),
                       [("target_norm", "string"), ("position", "int"), ("target", "string")])
    scored = pairs.withColumn("score", similarity(F.col("source_norm"), F.col("target_norm")))
    best = scored.groupBy("source_norm").agg(
        F.max_by(F.struct("target", "score"), F.struct(F.col("score"), -F.col("position"))).alias("__b"))
    return (best.select("source_norm", F.col("__b.target").alias("target"), F.col("__b.score").alias("score"))
            .where(F.col("score") >= threshold))


def fuzzy_match(headers: DataFrame, targets: DataFrame, threshold: float = 0.8) -> DataFrame:
    src = source_headers(headers).withColumn("source_norm", normalize_header(F.col("header")))
    best = best_fuzzy(headers, targets, threshold)
    return src.join(best, "source_norm").select("file_id", "ordinal", "header", "target", "score")


def auto_mapping(headers: DataFrame, targets: DataFrame, threshold: float = 0.8,
                 methods: tuple[str, ...] = ("exact", "case_insensitive", "fuzzy")) -> DataFrame:
    """(file_id, ordinal, header, target, method): exact, else case-insensitive,
    else fuzzy (>= threshold), else unmapped (NULL); ``methods`` restricts the
    cascade (e.g. exact and case-insensitive only).  Without targets every header
    maps to itself with method 'identity'."""
    src = source_headers(headers)
    if targets.limit(1).count() == 0:
        return src.select("file_id", "ordinal", "header", F.col("header").alias("target"),
                          F.lit("identity").alias("method"))
    exact = targets.select(F.col("header").alias("__exact")).distinct()
    ci = _ci_targets(targets).withColumnRenamed("target", "__ci")
    fz = best_fuzzy(headers, targets, threshold).select("source_norm", F.col("target").alias("__fz"))
    j = (src.join(exact, src["header"] == F.col("__exact"), "left")
         .join(ci, F.lower(src["header"]) == F.col("__low"), "left")
         .withColumn("source_norm", normalize_header(F.col("header")))
         .join(fz, "source_norm", "left"))
    use = {m: (F.col(c) if m in methods else F.lit(None).cast("string"))
           for m, c in (("exact", "__exact"), ("case_insensitive", "__ci"), ("fuzzy", "__fz"))}
    target = F.coalesce(use["exact"], use["case_insensitive"], use["fuzzy"])
    method = (F.when(use["exact"].isNotNull(), "exact").when(use["case_insensitive"].isNotNull(), "case_insensitive")
              .when(use["fuzzy"].isNotNull(), "fuzzy"))
    return j.select("file_id", "ordinal", "header", target.alias("target"), method.alias("method"))


def closest_mapping(headers: DataFrame, targets: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """(file_id, ordinal, header, target, matched): raw headers to the raw target
    with the highest similarity (target first) >= cutoff, ties to the target text
    that sorts last; otherwise the header itself."""
    src = source_headers(headers)
    h = src.select("header").distinct()
    t = targets.select(F.col("header").alias("target")).distinct()
    pairs = _with_each(h, template_rows(t), [("target", "string")])
    scored = pairs.withColumn("score", similarity(F.col("target"), F.col("header")))
    best = (scored.where(F.col("score") >= cutoff).groupBy("header")
            .agg(F.max_by("target", F.struct("score", "target")).alias("__t")))
    return (src.join(best, "header", "left")
            .select("file_id", "ordinal", "header", F.coalesce("__t", "header").alias("target"),
                    F.col("__t").isNotNull().alias("matched")))


def apply_overrides(mapping: DataFrame, overrides: DataFrame) -> DataFrame:
    """Final mapping after manual overrides applied in (set_at, override_id) order.

    The last event touching a header decides: a file-wide 'reset' (automatic
    target) or 'identity' (the header itself), or a 'set'/'skip' naming that
    header.  Both event kinds reduce to their latest per key with ``max_by``."""
    order = F.struct("set_at", "override_id")
    wide = (overrides.where(F.col("action").isin("reset", "identity"))
            .groupBy("file_id").agg(F.max_by(F.struct(order.alias("o"), F.col("action").alias("a")), order).alias("__fw")))
    own = (overrides.where(F.col("action").isin("set", "skip") & F.col("source_header").isNotNull())
           .groupBy("file_id", "source_header")
           .agg(F.max_by(F.struct(order.alias("o"), F.col("action").alias("a"), F.col("target_header").alias("t")),
                         order).alias("__own")))
    own = own.withColumnRenamed("file_id", "__of")
    j = (mapping.join(wide, "file_id", "left")
         .join(own, (F.col("file_id") == F.col("__of")) & (F.col("header") == F.col("source_header")), "left"))
    own_later = F.col("__own").isNotNull() & (F.col("__fw").isNull() | (F.col("__own.o") > F.col("__fw.o")))
    own_target = F.when(F.col("__own.a") == "set", F.col("__own.t"))
    wide_target = F.when(F.col("__fw.a") == "identity", F.col("header")).otherwise(F.col("target"))
    final = F.when(own_later, own_target).when(F.col("__fw").isNotNull(), wide_target).otherwise(F.col("target"))
    final = F.when(final == "", F.lit(None).cast("string")).otherwise(final)
    return j.select("file_id", "ordinal", "header", final.alias("target"),
                    F.when(final.isNotNull(), "Mapped").otherwise("Skipped").alias("status"))


def mapping_report(mapping: DataFrame) -> DataFrame:
    return mapping.select("file_id", "ordinal", F.col("header").alias("source_column"),
                          F.coalesce("target", F.lit("Not mapped")).alias("mapped_to"),
                          F.when(F.col("target").isNotNull(), "Mapped").otherwise("Skipped").alias("status"))


def mapping_summary(mapping: DataFrame) -> DataFrame:
    return mapping.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_columns"), F.count("target").alias("mapped_columns")).select(
        "file_id", "total_columns", "mapped_columns",
        (F.col("total_columns") - F.col("mapped_columns")).alias("skipped_columns"))


def format_column_names(headers: DataFrame) -> DataFrame:
    return (headers.where(F.col("header").isNotNull()).select("header").distinct()
            .select("header", format_identifier(F.col("header")).alias("formatted")))


SOURCE_WORDS = ("source", "input", "from", "original")
TARGET_WORDS = ("target", "output", "to", "final")


def parse_mapping_sheet(sheet: DataFrame, order_by: list[str]) -> DataFrame:
    """(source, target) pairs from a user mapping sheet.

    The source column is the last column whose lower-cased name contains one of
    source/input/from/original, the target column the last containing
    target/output/to/final.  Pairs with a blank or NULL side are dropped, values
    are read as text, and for a repeated source the last row (by ``order_by``) wins."""
    names = sheet.columns
    src = [c for c in names if any(w in c.lower() for w in SOURCE_WORDS)]
    tgt = [c for c in names if any(w in c.lower() for w in TARGET_WORDS) and c not in src]
    if not src or not tgt:
        return sheet.sparkSession.createDataFrame([], "source string, target string")
    s, t = F.col(src[-1]).cast("string"), F.col(tgt[-1]).cast("string")
    rows = sheet.select(s.alias("source"), t.alias("target"), F.struct(*order_by).alias("__o")).where(
        F.col("source").isNotNull() & F.col("target").isNotNull()
        & (F.trim("source") != "") & (F.trim("target") != ""))
    return rows.groupBy("source").agg(F.max_by("target", "__o").alias("target"))


def strict_sheet_mapping(headers: DataFrame, targets: DataFrame, sheets: DataFrame) -> DataFrame:
    """(file_id, source, target): headers that equal a target, overlaid by each file's sheet.

    ``sheets`` has file_id, row_no, source and target; a later row replaces an earlier one of
    the same source, and the sheet wins over the exact match even with a NULL target."""
    known = source_headers(headers)
    exact = known.join(targets, "header", "left_semi").select(
        "file_id", F.lit(None).cast("bigint").alias("row_no"), F.col("header").alias("source"), F.col("header").alias("target"))
    edits = (sheets.where(F.col("source").isNotNull()).join(headers.select("file_id"), "file_id", "left_semi")
             .select("file_id", F.col("row_no").cast("bigint"), "source", "target"))
    # NULL sorts first, so any sheet row comes after the exact match.
    last = F.max(F.struct("row_no", "target")).alias("last")
    return exact.union(edits).groupBy("file_id", "source").agg(last).select("file_id", "source", "last.target")


# ------------------------------------------------------------------ applying a mapping to a table

def rename_columns(df: DataFrame, mapping: dict[str, str | None], drop_unmapped: bool = False) -> DataFrame:
    """Rename ``df``'s columns by a source -> target mapping (sources the frame
    lacks are ignored).  A blank or None target leaves the column out; with
    ``drop_unmapped`` columns the mapping does not name are left out too.  Several
    sources on one target keep the first non-NULL value in column order."""
    targets: dict[str, list[str]] = {}
    order: list[str] = []
    for c in df.columns:
        if c in mapping:
            t = mapping[c]
            if not t:
                continue
        elif drop_unmapped:
            continue
        else:
            t = c
        if t not in targets:
            targets[t] = []
            order.append(t)
        targets[t].append(c)
    cols = [(F.coalesce(*[F.col(f"`{s}`") for s in targets[t]]) if len(targets[t]) > 1
             else F.col(f"`{targets[t][0]}`")).alias(t) for t in order]
    return df.select(*cols)


def format_columns(df: DataFrame) -> DataFrame:
    """``df`` with every column renamed to its safe identifier."""
    names = df.sparkSession.range(1).select(*[format_identifier(F.lit(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return df.toDF(*names.first())
