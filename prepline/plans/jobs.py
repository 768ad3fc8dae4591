"""Whole jobs that persist tables: ingest, compile, incremental merge, cleaning
recipe, export and stage status.

Persistent jobs keep their tables in a stable folder of the shared work area
keyed by the input folder, and publish them through ``CommitLog`` so a stopped
run can be restarted without duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepline.functions.dates import parse_any
from prepline.functions.numbers import DECIMAL_PATTERN, shortest_text, strict_double
from prepline.functions.tokens import present
from prepline.functions.types import is_float
from prepline.operators import clean
from prepline.operators import compile as comp
from prepline.operators import matching
from prepline.operators import profile
from prepline.operators.audit import history_sections, step_changes
from prepline.plans.store import CommitLog
from prepline.session import job_dir
from prepline.sources import uploads as up
from prepline.sources.tables import read_table

STAGED_SCHEMA = "file_id bigint, row_index bigint, cells array<string>, received_at timestamp_ntz, batch_id bigint"


# ------------------------------------------------------------------ ingest

def ingest_upload_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every upload, stage loaded files' rows once each, write rejects and
    the manifest; return the manifest (one status row per file).

    Every run stages the rows, by file_id and row_index, that are not staged yet.  So a
    restart after a stop adds only what is missing, and rows that arrive late for an
    upload batch still get in."""
    root = out_dir or job_dir(spark, "ingest", data_dir)
    log = CommitLog(spark, root)
    uploads = read_table(spark, data_dir, "uploads")
    headers = read_table(spark, data_dir, "upload_headers")
    rows = read_table(spark, data_dir, "upload_rows")
    loaded = up.loaded_files(uploads, headers).select("file_id", "batch_id")
    known = log.read_all("staged-", STAGED_SCHEMA).select("file_id", "row_index")
    fresh = up.staged_rows(rows.join(known, ["file_id", "row_index"], "left_anti").join(loaded.select("file_id"), "file_id", "left_semi"))
    log.write(f"staged-{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}",
              fresh.join(loaded, "file_id").select("file_id", "row_index", "cells", "received_at", "batch_id"))
    staged = log.read_all("staged-", STAGED_SCHEMA)
    manifest = up.classify(uploads, headers, staged.select("file_id", "row_index", "cells", "received_at"))
    log.write("manifest", manifest)
    log.write("rejects", manifest.where(F.col("status") == "rejected").select("file_id", "file_name", "reason"))
    return log.read("manifest")


def staged_upload_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The staged rows committed by ``ingest_upload_batch``."""
    root = out_dir or job_dir(spark, "ingest", data_dir)
    return CommitLog(spark, root).read_all("staged-", STAGED_SCHEMA).drop("batch_id")


# ------------------------------------------------------------------ header mapping

def auto_header_mapping(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole mapping job: choose the template (valid, smallest id), map every
    file's headers by the exact / case-insensitive / fuzzy cascade and write the
    mapping table; returns it read back."""
    log = CommitLog(spark, out_dir or job_dir(spark, "header_mapping", data_dir))
    templates = read_table(spark, data_dir, "header_templates")
    validation = matching.validate_templates(templates)
    log.write("template_choice", validation)
    mapping = matching.auto_mapping(read_table(spark, data_dir, "upload_headers"), matching.target_headers(templates))
    log.write("mapping", mapping)
    return log.read("mapping")


# ------------------------------------------------------------------ compile

def _compile_inputs(spark: SparkSession, data_dir: str):
    return tuple(read_table(spark, data_dir, n) for n in ("uploads", "upload_headers", "upload_rows",
                                                          "header_templates"))


def compile_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole compile job; the compiled table is written and returned read back."""
    log = CommitLog(spark, out_dir or job_dir(spark, "compile", data_dir))
    compiled = comp.compile_table(*_compile_inputs(spark, data_dir))
    log.write("compiled", compiled)
    return log.read("compiled")


def _number(text: Column) -> Column:
    # Adding zero turns -0 into 0, so that the two are equal in every later step.
    return strict_double(text) + F.lit(0.0)


RESULT_READERS = {"sampled_on": parse_any, "result": _number, "detection_limit": _number, "depth_m": _number}


def prepare_uploaded_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn all uploaded files into one typed results table without duplicate rows.

    Dates and numbers are read from text.  A text that does not read as such leaves NULL in
    the row and goes to the ``quarantine`` table with its file, row and column.  ``counts``
    says how many rows were read, kept and dropped as duplicates."""
    log = CommitLog(spark, out_dir or job_dir(spark, "prepared_results", data_dir))
    mapped, names = comp.mapped_rows(*_compile_inputs(spark, data_dir), keep_unmapped_files=False)
    log.write("rows", comp.typed_rows(mapped, RESULT_READERS, ["file_id", "row_index"]))
    rows = log.read("rows")
    log.write("quarantine", rows.select("file_id", "row_index", F.inline("unreadable")))
    log.write("results", rows.select(*names).distinct())
    results = log.read("results")
    read, kept = rows.count(), results.count()
    log.write("counts", spark.createDataFrame([(read, kept, read - kept)], "rows_read long, rows_kept long, duplicates_dropped long"))
    return results


def changed_batches(uploads: DataFrame, headers: DataFrame, rows: DataFrame, done: DataFrame) -> DataFrame:
    """(batch_id, received, started) of the upload batches whose number of received rows
    differs from that in ``done`` (batch_id, received): new ones, and those with late rows.

    ``started`` is the first upload among the batch's loaded files; batches without any are
    left out.  Only the rows' file_id is read."""
    received = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    batches = (up.loaded_files(uploads, headers).select("file_id", "batch_id", "uploaded_at").join(received, "file_id", "left")
               .groupBy("batch_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("received"), F.min("uploaded_at").alias("started")))
    return batches.join(done, ["batch_id", "received"], "left_anti")


LEDGER = "batch_id bigint, received bigint"


def compile_incremental_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              batches_per_commit: int = 1000) -> DataFrame:
    """Merge new upload batches into the compiled table, adding only rows not already present.

    Batches go in by the time of their first upload, in groups of ``batches_per_commit``.
    The rows of all pending batches are compiled and compared with the compiled table in one
    pass, which leaves each new row with the first group that holds it; then group after
    group is merged and entered in the ledger with its number of rows.  So a run reads new
    batches and those with late rows only, and a restart goes on after the last committed
    group; a group merged but not entered adds nothing again."""
    log = CommitLog(spark, out_dir or job_dir(spark, "compile_incremental", data_dir))
    uploads, headers, rows, templates = _compile_inputs(spark, data_dir)
    order = Window.orderBy("started", "batch_id")  # one row per upload batch
    log.write("pending", changed_batches(uploads, headers, rows, log.read_all("ledger-", LEDGER))
              .withColumn("part", F.floor((F.row_number().over(order) - 1) / batches_per_commit)))
    pending = log.read("pending")
    names = comp.target_names(matching.target_headers(templates))
    stored = ", ".join(f"`{n}` string" for n in names) + ", __h bigint"
    parts = (pending.agg(F.max("part")).first()[0] or 0) + 1 if pending.head(1) else 0
    if parts:
        log.write("files", uploads.join(pending.select("batch_id", "part"), "batch_id"))
        files = log.read("files")
        wanted = lambda table: table.join(files.select("file_id"), "file_id", "left_semi")
        mapped, _ = comp.mapped_rows(files, wanted(headers), wanted(rows), templates, keep_unmapped_files=False, carry=("part",))
        fresh = mapped.groupBy(*[F.lower(F.col(n)).alias(n) for n in names]).agg(F.min("part").alias("part")).withColumn("__h", F.xxhash64(*names))
        if any(u.startswith("merge-") for u in log.units()):
            current = log.read_all("merge-", stored).select("__h", *[F.col(n).alias(f"__c_{n}") for n in names])
            # a 64-bit row hash is the join key (one cheap key instead of twelve text columns);
            # the full NULL-safe comparison decides, so collisions are harmless
            cond = [fresh["__h"] == current["__h"]] + [fresh[n].eqNullSafe(current[f"__c_{n}"]) for n in names]
            fresh = fresh.join(current, cond, "left_anti")
        log.write("fresh", fresh, by=("part",))
    for part in range(parts):
        now = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
        log.write(f"merge-{now}", log.read("fresh", schema=f"{stored}, part bigint").where(F.col("part") == part).drop("part"))
        log.write(f"ledger-{now}", pending.where(F.col("part") == part).select("batch_id", "received"))
    return log.read_all("merge-", stored).drop("__h")


# ------------------------------------------------------------------ profiles of all uploads

# Distinct texts within 5 %, and a median within 1 % of the ranks, with a wide margin.
DISTINCT_BITS, MEDIAN_SIZE = 14, 1600
PROFILE = ("batch_id bigint, received bigint, column_name string, rows bigint, missing bigint, numbers bigint, "
           "texts binary, amounts binary")


def batch_profiles(mapped: DataFrame, names: list[str]) -> DataFrame:
    """One mergeable profile per batch and target column of ``mapped`` rows, which have
    batch_id and received too: exact counts, and sketches of the distinct texts and of the
    numbers."""
    cells = mapped.select("batch_id", "received", F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).alias("text")) for n in names])).alias("c")).select("batch_id", "received", "c.*")
    number = _number(F.col("text"))
    number = F.when(F.abs(number) < float("inf"), number)
    return cells.groupBy("batch_id", "received", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("text").isNull()).alias("missing"), F.count(number).alias("numbers"),
        F.hll_sketch_agg("text", DISTINCT_BITS).alias("texts"), F.kll_sketch_agg_double(number, MEDIAN_SIZE).alias("amounts"))


def upload_profile_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles of all uploads up to each month: (month, column_name, rows, missing, numbers,
    approx_distinct, approx_median).

    Every batch is read once and leaves a profile per column; later runs read only new
    batches and those with late rows, whose new profile takes the old one's place.  A month's
    figures merge the stored profiles of its own and earlier batches."""
    log = CommitLog(spark, out_dir or job_dir(spark, "upload_profiles", data_dir))
    uploads, headers, rows, templates = _compile_inputs(spark, data_dir)
    known = log.read_all("profiles-", PROFILE).select("batch_id", "received").distinct()
    changed = changed_batches(uploads, headers, rows, known)
    log.write("files", uploads.join(changed.select("batch_id", "received"), "batch_id"))
    files = log.read("files")
    wanted = lambda table: table.join(files.select("file_id"), "file_id", "left_semi")
    if files.head(1):
        mapped, names = comp.mapped_rows(files, wanted(headers), wanted(rows), templates, carry=("batch_id", "received"))
        log.write(f"profiles-{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}", batch_profiles(mapped, names))

    now = changed_batches(uploads, headers, rows, spark.createDataFrame([], LEDGER))
    months = now.select("batch_id", "received", F.trunc("started", "month").alias("month"))
    merged = [F.sum(c).alias(c) for c in ("rows", "missing", "numbers")] + [
        F.hll_union_agg("texts").alias("texts"), F.kll_merge_agg_double("amounts", MEDIAN_SIZE).alias("amounts")]
    per_month = log.read_all("profiles-", PROFILE).join(months, ["batch_id", "received"]).groupBy("month", "column_name").agg(*merged)
    # Calendar months are few, whatever the number of uploads.
    known_months = F.array(*[F.lit(r["month"]) for r in months.select("month").distinct().collect()]).cast("array<date>")
    later = per_month.withColumn("month", F.explode(F.filter(known_months, lambda m: m >= F.col("month"))))
    total = later.groupBy("month", "column_name").agg(*merged)
    median = F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return total.select("month", "column_name", "rows", "missing", "numbers", F.hll_sketch_estimate("texts").cast("double").alias("approx_distinct"),
                        median.alias("approx_median"))


# ------------------------------------------------------------------ cleaning recipe

ARRIVAL_ORDER = ["received_at", "measurement_id"]
STEPS_PER_WRITE = 8
# Columns of at most this many different values are counted together.
FEW_VALUES = 10_000
DECIMAL = re.compile(DECIMAL_PATTERN)
HISTORY_SCHEMA = ("recipe_id bigint, step_no int, operation string, columns array<string>, params map<string,string>, "
                  "status string, message string, rows_before bigint, rows_after bigint, values_changed bigint, "
                  "rows_affected bigint, recorded_at timestamp, missing_left bigint, result_mean double, depth_mean double, "
                  "samples array<struct<column_name:string,measurement_id:bigint,before:string,after:string>>")


def _changes(before: DataFrame, after: DataFrame, columns: list[str]):
    """Counts and samples of the changes in ``columns``, as text.  The rows of ``after`` also
    hold the values they had in ``before``, as ``_was_<column>``, so nothing is joined."""
    as_text = lambda df, c, name: (F.nanvl(name, F.lit(None).cast("double")) if is_float(df.schema[c].dataType) else F.col(name)).cast("string")
    return step_changes(after, [{c: (as_text(before, c, f"_was_{c}"), as_text(after, c, c)) for c in columns}],
                        F.col("_order.measurement_id"), [F.col("_order")]).first()


def _state(stats: dict, columns: list[str]) -> dict:
    """Rows, values missing in ``columns``, and the means of the measured values, by the
    statistics of every column."""
    mean = lambda c: stats[c]["mean"] if c in stats else None
    some = next(iter(stats.values()))
    return {"rows": some["non_null_count"] + some["missing_count"], "missing_left": sum(stats[c]["missing_count"] for c in columns),
            "result_mean": mean("result"), "depth_mean": mean("depth_m")}


def _formats_split(df: DataFrame, columns: list[str], least: float = 0.0) -> tuple[list[str], list[str]]:
    """Which of the given columns hold dates and which numbers, by the share of their
    non-missing values that read as such (one aggregate, collected: a handful of numbers).
    Text columns under the share ``least`` for both are neither, nor are typed ones."""
    cols = [c for c in columns if c in df.columns and isinstance(df.schema[c].dataType, T.StringType)]
    if not cols:
        return [], []
    tests = {"d": lambda c: parse_any(c).isNotNull(), "n": lambda c: strict_double(c).isNotNull()}
    r = df.agg(*[F.avg(F.when(F.col(c).isNotNull(), test(F.col(c).cast("string")).cast("int"))).alias(f"{k}{i}")
                 for k, test in tests.items() for i, c in enumerate(cols)]).first()
    share = {c: (r[f"d{i}"] or 0, r[f"n{i}"] or 0) for i, c in enumerate(cols)}
    kept = [c for c in cols if max(share[c]) >= least]
    return [c for c in kept if share[c][0] > share[c][1]], [c for c in kept if share[c][0] <= share[c][1]]


def run_step(df: DataFrame, step) -> tuple[DataFrame, dict]:
    """Apply one recipe step; returns (new frame, parameters)."""
    op = step["operation"]
    cols = [c for c in (step["columns"] or df.columns) if c in df.columns and not c.startswith("_")]
    params = {k: str(step[k]) for k in ("method", "handling", "custom_value", "decimal_places") if step[k] is not None}
    data_cols = [c for c in df.columns if not c.startswith("_")]
    if op == "remove_duplicates":
        keys = cols if step["columns"] else data_cols
        return clean.keep_first(df, keys, ["_order"]), params
    if op == "correct_formats":
        dates, nums = _formats_split(df, cols, 0.0 if step["columns"] else 0.8)
        fixed = clean.correct_formats(df, dates, nums)
        return fixed.select(*df.columns), {**params, "date_columns": ",".join(dates), "numeric_columns": ",".join(nums)}
    if op == "handle_missing":
        method, custom = step["method"], step["custom_value"]
        if method is None or (method == "custom" and custom is None):
            raise ValueError("handle_missing needs a method, and 'custom' a value")
        numbers = [c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)]
        if method == "custom" and numbers and not DECIMAL.match(custom.strip()):
            # a number column filled with text becomes text
            df = df.withColumns({c: present(df, c).cast("string") for c in numbers})
        return clean.impute(df, cols, method, custom), params
    if op == "handle_outliers":
        method, handling = step["method"] or "zscore", step["handling"] or "cap"
        num = [c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)]
        if handling == "remove":
            return clean.remove_outliers(df, num, method), params
        if handling == "cap":
            return clean.cap_outliers(df, num, method), params
        if handling in ("mean", "median"):
            return clean.replace_outliers(df, num, method, handling), params
        raise ValueError(f"unknown outlier handling {handling!r}")
    if op == "round" and step["decimal_places"] is None:
        raise ValueError("round needs a number of decimal places")
    if op == "round":
        num = [c for c in cols if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
        return clean.round_half_even(df, num, int(step["decimal_places"])).select(*df.columns), params
    raise ValueError(f"unknown operation {op!r}")


def apply_cleaning_recipe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every recipe of ``cleaning_steps`` on the measurements, step by step.

    A step that changes values or filters rows is an expression over the rows before it, so
    its changes are counted in one scan; only rows without duplicates are written in between
    (and every ``STEPS_PER_WRITE`` steps, to keep plans short); what the last step leaves is
    the cleaned table.  Column statistics follow each step: as long as no row goes, columns
    that a step leaves alone keep theirs, removing duplicates keeps every distinct value
    of the columns compared, and a column without repeated values never gets any when rows go.
    The rows, missing values and means that a step leaves are taken from these statistics.  A
    failing or unknown step is recorded and leaves the data unchanged.  The history holds
    every step's settings, counts, first changes per column and what it leaves (missing
    values, means); it is also written as an export shows it.  Returns the history."""
    log = CommitLog(spark, out_dir or job_dir(spark, "cleaning", data_dir))
    steps = read_table(spark, data_dir, "cleaning_steps").dropDuplicates(["recipe_id", "step_no"]) \
        .orderBy("recipe_id", "step_no").collect()  # a small configuration table
    base = read_table(spark, data_dir, "measurements").withColumn("_order", F.struct(*ARRIVAL_ORDER))
    visible = lambda df: [c for c in df.columns if not c.startswith("_")]

    def write_stats(unit: str, df: DataFrame, columns: list[str], known: DataFrame | None = None, unique: dict[str, int] | None = None,
                    different: Collection[str] = (), few: Collection[str] = ()) -> tuple[DataFrame, dict]:
        """Statistics of ``columns``, some with known distinct counts, some known to hold no
        value twice (``different``) or ``few`` values; those of the others are taken from
        ``known``.  Returned as written, and by column."""
        found = None
        if columns:
            found = profile.column_stats_snapshot(df.select(*columns), unique={**(unique or {}), **dict.fromkeys(different, 0)}, few=few)
            found = found.withColumn("unique_count", F.when(F.col("column_name").isin(*different), F.col("non_null_count")).otherwise(F.col("unique_count")))
        if known is not None:
            kept = known.where(~F.col("column_name").isin(columns))
            found = kept if found is None else kept.unionByName(found)
        written = spark.read.parquet(log.write(f"{unit}-stats", found))
        figures = written.select("column_name", "non_null_count", "missing_count", "unique_count", "mean").collect()
        return written, {r["column_name"]: r for r in figures}

    history, base_stats = [], write_stats("input", base, visible(base))
    for recipe_id in sorted({s["recipe_id"] for s in steps}):
        current, (stats, figures), cleaned = base, base_stats, f"recipe-{recipe_id:06d}-cleaned"
        own = [s for s in steps if s["recipe_id"] == recipe_id]
        for number, step in enumerate(own, start=1):
            unit = f"recipe-{recipe_id:06d}-step-{step['step_no']:04d}"
            touched = [c for c in (step["columns"] or current.columns) if c in visible(current)]
            before, samples, changed, affected = _state(figures, touched), [], 0, 0
            try:
                if step["operation"] == "remove_duplicates":
                    nxt, params = run_step(current, step)
                else:
                    wide, params = run_step(current.withColumns({f"_was_{c}": F.col(c) for c in touched}), step)
                    found = _changes(current, wide, touched)
                    rows, changed, affected, samples = (found[c] for c in ("rows", "values_changed", "rows_affected", "samples"))
                    nxt = wide.select(*current.columns)
                if number == len(own):
                    nxt = spark.read.parquet(log.write(cleaned, nxt.select(*visible(nxt))))
                elif step["operation"] == "remove_duplicates" or number % STEPS_PER_WRITE == 0:
                    nxt = spark.read.parquet(log.write(unit, nxt))
                if step["operation"] == "remove_duplicates":
                    rows = nxt.count()
                current, status, message = nxt, "applied", f"{step['operation']} applied"
            except (ValueError, TypeError) as exc:
                params, rows, status, message = {}, before["rows"], "skipped", str(exc)
                changed, affected, samples = 0, 0, []
            if rows != before["rows"]:
                same = touched if step["operation"] == "remove_duplicates" else []
                # Rows that go add no values to those that stay.
                different = [c for c, r in figures.items() if r["unique_count"] == r["non_null_count"]]
                few = [c for c, r in figures.items() if r["unique_count"] <= FEW_VALUES]
                unique = {c: figures[c]["unique_count"] for c in same}
                stats, figures = write_stats(unit, current, visible(current), unique=unique, different=different, few=few)
            else:
                moved = touched if status == "applied" and step["operation"] != "remove_duplicates" else []
                stats, figures = write_stats(unit, current, moved, stats)
            after = _state(figures, touched)
            if status == "applied" and step["operation"] == "handle_missing":
                message += f", {after['missing_left']} values still missing"
            history.append((recipe_id, step["step_no"], step["operation"], step["columns"], params, status, message,
                            before["rows"], after["rows"], changed, max(affected, before["rows"] - after["rows"]),
                            datetime.now(timezone.utc).replace(tzinfo=None), after["missing_left"], after["result_mean"], after["depth_mean"], samples))
        if status == "skipped":
            log.write(cleaned, current.select(*visible(current)))
    hist = spark.createDataFrame(history, HISTORY_SCHEMA)
    log.write("history", hist)
    log.write("history-sections", history_sections(log.read("history").where("status = 'applied'")))
    return log.read("history")


def compare_cleaning_recipes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stored recipe and show what each of its steps leaves of the measurements:
    rows, missing values in the step's columns, and the means of result and depth."""
    history = apply_cleaning_recipe(spark, data_dir, out_dir or job_dir(spark, "recipe_comparison", data_dir))
    return history.select("recipe_id", "step_no", "operation", (F.col("status") == "applied").alias("applied"), F.col("rows_after").alias("rows"),
                          "missing_left", "result_mean", "depth_mean")


# ------------------------------------------------------------------ export

def export_bundle(df: DataFrame, out_root: str, stage: str, history: DataFrame | None = None) -> DataFrame:
    """Write ``data`` (CSV with header), ``metadata``, ``history``, ``column_statistics``
    and ``readme`` side by side under ``out_root``; return the metadata table."""
    spark = df.sparkSession
    # white space, microseconds and the difference of NULL and '' survive; a quote in a value is doubled
    (df.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"',
                      timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(f"{out_root}/data"))
    stats = profile.column_stats_snapshot(df)
    stats.write.parquet(f"{out_root}/column_statistics")
    (history if history is not None else spark.createDataFrame([], HISTORY_SCHEMA)).write.parquet(
        f"{out_root}/history")
    names = df.columns
    summary = df.agg(F.count(F.lit(1)).cast("string").alias("rows")).select(F.explode(F.array(
        F.struct(F.lit("rows").alias("key"), F.col("rows").alias("value")),
        F.struct(F.lit("columns").alias("key"), F.lit(str(len(names))).alias("value")),
        F.struct(F.lit("column_names").alias("key"), F.lit(", ".join(names)).alias("value")),
        F.struct(F.lit("stage").alias("key"), F.lit(stage).alias("value")),
        F.struct(F.lit("export_date").alias("key"),
                 F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).alias("value")),
    )).alias("s")).select(F.lit("summary").alias("section"), "s.key", "s.value")
    figures = [c for c in stats.columns if c not in ("column_name", "data_type")]

    def as_text(f: str):
        dtype = stats.schema[f].dataType
        if isinstance(dtype, T.DoubleType):
            return shortest_text(F.col(f))
        if isinstance(dtype, T.TimestampNTZType):
            return F.date_format(F.col(f), "yyyy-MM-dd HH:mm:ss")
        return F.col(f).cast("string")
    long = stats.select("column_name", F.explode(F.array(*[
        F.struct(F.lit(f).alias("stat"), as_text(f).alias("value")) for f in figures])).alias("s")) \
        .where(F.col("s.value").isNotNull()) \
        .select(F.lit("column_statistics").alias("section"),
                F.concat_ws(".", "column_name", "s.stat").alias("key"), F.col("s.value").alias("value"))
    metadata = summary.unionByName(long)
    if history is not None:
        metadata = metadata.unionByName(history_sections(history))
    metadata.write.parquet(f"{out_root}/metadata")
    readme = spark.createDataFrame([(
        "This bundle holds the exported dataset (data/, CSV with a header row), its metadata (metadata/: "
        "summary and per-column statistics as section/key/value rows), the cleaning history (history/) and the "
        "column statistics table (column_statistics/).",)], "text string")
    readme.write.text(f"{out_root}/readme")
    return spark.read.parquet(f"{out_root}/metadata")


def export_cleaned_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the measurements as the current compiled stage (no cleaning history)."""
    from prepline.session import run_dir
    m = read_table(spark, data_dir, "measurements")
    return export_bundle(m, out_dir or run_dir(spark, "export"), "compiled")


# ------------------------------------------------------------------ stage

def current_stage_status(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The dataset later jobs read: the latest cleaned table if a recipe ran, else
    the compiled table, else the first uploaded loaded file; with its row and
    column counts."""
    cleaning = CommitLog(spark, f"{work_dir}/cleaning" if work_dir else job_dir(spark, "cleaning", data_dir))
    compiled = CommitLog(spark, f"{work_dir}/compile" if work_dir else job_dir(spark, "compile", data_dir))
    cleaned_units = sorted(u for u in cleaning.units() if u.endswith("-cleaned"))
    schema = "stage string, source string, rows bigint, columns bigint"
    if cleaned_units:
        df = cleaning.read(cleaned_units[-1])
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("cleaned").alias("stage"), F.lit(cleaned_units[-1]).alias("source"), "rows",
            F.lit(len(df.columns)).cast("bigint").alias("columns"))
    if "compiled" in compiled.units():
        df = compiled.read("compiled")
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("compiled").alias("stage"), F.lit("compiled").alias("source"), "rows",
            F.lit(len(df.columns)).cast("bigint").alias("columns"))
    uploads = read_table(spark, data_dir, "uploads")
    headers = read_table(spark, data_dir, "upload_headers")
    first = up.loaded_files(uploads, headers).orderBy("uploaded_at", "file_id").limit(1)
    staged = up.staged_rows(read_table(spark, data_dir, "upload_rows"))
    cols = up.header_files(headers)
    out = (first.join(cols, "file_id").join(up.row_counts(staged), "file_id", "left")
           .select(F.lit("uploaded").alias("stage"), F.col("file_name").alias("source"),
                   F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.col("columns").cast("bigint")))
    return out if out.columns else spark.createDataFrame([], schema)


