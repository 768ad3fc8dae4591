"""Streaming jobs over the measurements and upload tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.functions.dates import parse_any
from prepline.functions.numbers import is_strict_number, strict_double
from prepline.functions.tokens import standardize_missing

from prepline.plans.store import CommitLog
from prepline.session import is_folder, job_dir
from prepline.sources import uploads as up
from prepline.sources.tables import SCHEMAS, read_table
from prepline.streaming.lateness import mark_late

ARRIVAL = ["received_at", "measurement_id"]
LATE_DELAY = dt.timedelta(days=7)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of its Parquet files, with its declared schema.  The table
    may be one file or a folder of part files."""
    reader, path = spark.readStream.schema(SCHEMAS[name]), f"{data_dir}/{name}.parquet"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_batches(stream: DataFrame, root: str, handle) -> None:
    """Run ``stream`` to the end of its available input; ``handle(batch_df, batch_id,
    log)`` publishes the batch through the commit log under ``root``."""
    log = CommitLog(stream.sparkSession, f"{root}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id, log)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _unit(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:012d}"


def _prior_max(log: CommitLog, batch_id: int):
    """Largest event time committed by batches before ``batch_id``."""
    earlier = [p for u, p in log.units().items() if u.startswith("state-") and int(u.split("-")[1]) < batch_id]
    if not earlier:
        return None
    r = log.spark.read.parquet(*earlier).agg(F.max("max_event").alias("m")).first()
    return r["m"]


def _commit_state(log: CommitLog, batch_id: int, kept: DataFrame, prior) -> None:
    unit = _unit("state", batch_id)
    if unit in log.units():
        return
    m = kept.agg(F.max("sampled_at").alias("m")).first()["m"]
    values = [x for x in (m, prior) if x is not None]
    state = log.spark.createDataFrame([(batch_id, max(values) if values else None, m)],
                                      "batch_id bigint, max_event timestamp_ntz, latest_kept timestamp_ntz")
    log.write(unit, state)


# ------------------------------------------------------------------ window quality

WINDOW_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, missing_result bigint, "
                 "negative_result bigint, invalid_number bigint")


def stream_window_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per one-day event-time window: rows, missing results, negative results and
    unreadable result texts; rows later than the 7-day watermark are dropped."""
    root = out_dir or job_dir(spark, "stream_window_quality", data_dir)

    def handle(batch: DataFrame, batch_id: int, log: CommitLog) -> None:
        unit = _unit("windows", batch_id)
        prior = _prior_max(log, batch_id)
        rows = batch.where(F.col("sampled_at").isNotNull()).select(*ARRIVAL, "sampled_at", "result", "result_text")
        marked = mark_late(rows, "sampled_at", ARRIVAL, LATE_DELAY, prior)
        kept = marked.where(~F.col("__late"))
        if unit not in log.units():
            start = F.date_trunc("day", F.col("sampled_at").cast("timestamp")).cast("timestamp_ntz")
            agg = kept.groupBy(start.alias("window_start")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("result").isNull() | F.isnan("result")).alias("missing_result"),
                F.count_if(F.col("result") < 0).alias("negative_result"),
                F.count_if(~F.coalesce(is_strict_number(F.col("result_text")), F.lit(False))).alias("invalid_number"))
            log.write(unit, agg.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY"))
                                       .alias("window_end"), "rows", "missing_result", "negative_result",
                                       "invalid_number"))
        _commit_state(log, batch_id, kept, prior)

    run_batches(read_stream(spark, data_dir, "measurements"), root, handle)
    parts = CommitLog(spark, f"{root}/out").read_all("windows-", WINDOW_SCHEMA)
    return parts.groupBy("window_start", "window_end").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "missing_result", "negative_result", "invalid_number")])


# ------------------------------------------------------------------ dedupe

DEDUPE_SCHEMA = "measurement_id bigint, site_code string, analyte string, sampled_at timestamp_ntz, result double"
DEDUPE_KEYS = ["site_code", "analyte", "sampled_at"]


def _matchable(log: CommitLog, prior: dt.datetime | None) -> DataFrame:
    """Rows kept by earlier batches that a row of this batch can still repeat: anything older
    than the latest event so far less the delay would be late itself.  Batches whose events
    all lie before that are not opened, and of the others only the files and row groups
    that reach into it."""
    spark, units = log.spark, log.units()
    if prior is None:
        return spark.createDataFrame([], DEDUPE_SCHEMA)
    oldest = prior - LATE_DELAY
    states = [p for u, p in units.items() if u.startswith("state-")]
    latest = spark.read.schema("batch_id bigint, latest_kept timestamp_ntz").parquet(*states)
    old = {_unit("kept", r["batch_id"]) for r in latest.where(F.col("latest_kept") < F.lit(oldest)).collect()}
    paths = [p for u, p in sorted(units.items()) if u.startswith("kept-") and u not in old]
    seen = spark.read.schema(DEDUPE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], DEDUPE_SCHEMA)
    return seen.where(F.col("sampled_at") >= F.lit(oldest))


def stream_dedupe_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First arrival of each (site, analyte, sampling time); late rows dropped."""
    root = out_dir or job_dir(spark, "stream_dedupe", data_dir)

    def handle(batch: DataFrame, batch_id: int, log: CommitLog) -> None:
        unit = _unit("kept", batch_id)
        prior = _prior_max(log, batch_id)
        rows = batch.where(F.col("sampled_at").isNotNull()).select(*ARRIVAL, *DEDUPE_KEYS, "result")
        kept = mark_late(rows, "sampled_at", ARRIVAL, LATE_DELAY, prior).where(~F.col("__late"))
        if unit not in log.units():
            first = kept.groupBy(*DEDUPE_KEYS).agg(
                F.min_by(F.struct("measurement_id", "result"), F.struct(*ARRIVAL)).alias("__f"))
            first = first.select("__f.measurement_id", *DEDUPE_KEYS, "__f.result")
            seen = _matchable(log, prior).select(*DEDUPE_KEYS)
            cond = [first[k].eqNullSafe(seen[k]) for k in DEDUPE_KEYS]
            # In the order of event time, so that later batches skip the files they cannot match.
            log.write(unit, first.join(seen, cond, "left_anti").repartitionByRange("sampled_at").sortWithinPartitions("sampled_at"))
        _commit_state(log, batch_id, kept, prior)

    run_batches(read_stream(spark, data_dir, "measurements"), root, handle)
    return CommitLog(spark, f"{root}/out").read_all("kept-", DEDUPE_SCHEMA)


# ------------------------------------------------------------------ outlier cap

def stream_outlier_cap(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Streamed results capped at mean -/+ 3 sample std of a historical baseline per
    analyte (stream-static join; the baseline is one row per analyte)."""
    root = out_dir or job_dir(spark, "stream_outlier_cap", data_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    hist = read_table(spark, data_dir, "measurements").where(F.col("received_at") < cut)
    v = F.nanvl(F.col("result"), F.lit(None).cast("double"))
    base = hist.groupBy(F.col("analyte").alias("__a")).agg(F.avg(v).alias("__mean"), F.stddev_samp(v).alias("__sd"))
    base = base.select("__a", (F.col("__mean") - 3 * F.col("__sd")).alias("__lo"),
                       (F.col("__mean") + 3 * F.col("__sd")).alias("__hi")).where(F.col("__lo").isNotNull())
    stream = read_stream(spark, data_dir, "measurements").where(F.col("received_at") >= cut)
    j = stream.join(base, stream["analyte"].eqNullSafe(base["__a"]), "left")
    present = F.col("result").isNotNull() & ~F.isnan("result")
    capped = F.when(present & F.col("__lo").isNotNull(),
                    F.least(F.greatest(F.col("result"), F.col("__lo")), F.col("__hi"))).otherwise(F.col("result"))
    out = j.select("measurement_id", "analyte", "result", capped.alias("capped"))
    out = out.withColumn("flagged", F.coalesce(~F.col("capped").eqNullSafe(F.col("result")), F.lit(False)))
    sink = f"{root}/capped"
    q = (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("measurement_id bigint, analyte string, result double, capped double, flagged boolean") \
                .parquet(sink)


# ------------------------------------------------------------------ standardise with rejects

ACCEPT_SCHEMA = ("measurement_id bigint, site_code string, analyte string, result_number double, "
                 "sampled_on timestamp_ntz, qualifier string")


def stream_standardize_with_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing tokens to NULL, result text and date text converted; rows whose
    result text is present but unreadable go to the reject table with a reason."""
    root = out_dir or job_dir(spark, "stream_standardize", data_dir)

    def handle(batch: DataFrame, batch_id: int, log: CommitLog) -> None:
        std = standardize_missing(batch)
        conv = std.select("*", strict_double(F.col("result_text")).alias("result_number"),
                          parse_any(F.col("sampled_on_text")).alias("sampled_on"))
        bad = F.col("result_text").isNotNull() & F.col("result_number").isNull()
        units = log.units()
        if _unit("rejects", batch_id) not in units:
            log.write(_unit("rejects", batch_id),
                      conv.where(bad).select(*batch.columns, F.lit("unreadable result_text").alias("reason")))
        if _unit("accepted", batch_id) not in units:
            log.write(_unit("accepted", batch_id), conv.where(~bad).select(
                "measurement_id", "site_code", "analyte", "result_number", "sampled_on", "qualifier"))

    run_batches(read_stream(spark, data_dir, "measurements"), root, handle)
    return CommitLog(spark, f"{root}/out").read_all("accepted-", ACCEPT_SCHEMA)


def rejected_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reject table written by ``stream_standardize_with_rejects``."""
    root = out_dir or job_dir(spark, "stream_standardize", data_dir)
    return CommitLog(spark, f"{root}/out").read_all(
        "rejects-", SCHEMAS["measurements"] + ", reason string")


# ------------------------------------------------------------------ upload rows

STAGE_SCHEMA = "file_id bigint, row_index bigint, cells array<string>, received_at timestamp_ntz"


def stream_ingest_upload_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upload rows streamed into staging: supported files only, one row per
    (file_id, row_index) with the earliest received copy.  Each batch commits its
    own first copies; the staging view keeps the earliest across batches."""
    root = out_dir or job_dir(spark, "stream_ingest", data_dir)
    uploads = read_table(spark, data_dir, "uploads")
    supported = uploads.where(up.file_type(F.col("file_name")) != "unknown").select("file_id")

    def handle(batch: DataFrame, batch_id: int, log: CommitLog) -> None:
        unit = _unit("staged", batch_id)
        if unit in log.units():
            return
        rows = batch.join(supported, "file_id", "left_semi")
        log.write(unit, up.staged_rows(rows).select("file_id", "row_index", "cells", "received_at"))

    run_batches(read_stream(spark, data_dir, "upload_rows"), root, handle)
    parts = CommitLog(spark, f"{root}/out").read_all("staged-", STAGE_SCHEMA)
    return up.staged_rows(parts)


