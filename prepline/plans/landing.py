"""Jobs on raw files as they land: delimited text and workbooks become tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.operators.matching import TARGET_SHEET
from prepline.plans.store import CommitLog
from prepline.session import job_dir, run_dir
from prepline.sources import files
from prepline.sources.tables import read_table

ROWS = "file_id bigint, row_index bigint, cells array<string>"
HEADERS = "file_id bigint, ordinal int, header string"
FILES = "file_id bigint, file_name string, landed_at timestamp_ntz, status string, reason string, rows bigint, columns int"


def extension(file_name: Column) -> Column:
    """The text after a name's last dot, in lower case; '' without a dot."""
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)$", 1))


class LandedFiles:
    """The tables that ``ingest_landing_files`` keeps, batch by batch.

    A batch counts once its table of files is committed, which happens last; what a stopped
    run left behind is never seen."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, root)

    def _table(self, name: str, schema: str) -> DataFrame:
        units = self.log.units()
        paths = [units[f"{name}-{u.removeprefix('files-')}"] for u in sorted(units) if u.startswith("files-")]
        spark = self.log.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """Every file read so far: loaded with its size, or rejected with the reason."""
        return self._table("files", FILES)

    def headers(self) -> DataFrame:
        return self._table("headers", HEADERS)

    def rows(self) -> DataFrame:
        """All rows of loaded files; row_index 0 is the header."""
        return self._table("rows", ROWS)


def ingest_landing_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the landed files that no earlier run has read, and return all rows loaded so far.

    Comma-separated files and the first sheets of workbooks are loaded; other files are
    rejected as 'unsupported', damaged ones and those without a header row as 'unreadable'.
    A rejected file never changes another one's rows, and no run repeats or changes rows that
    are loaded.  Headers, rows and the state of each file are kept (see ``LandedFiles``).
    """
    store, work = LandedFiles(spark, out_dir or job_dir(spark, "landing", data_dir)), run_dir(spark, "landing")
    landed = read_table(spark, data_dir, "landing_files").join(store.files().select("file_id"), "file_id", "left_anti")
    kind = extension(F.col("file_name"))
    delimited = files.delimited_rows(landed.filter(kind == "csv"))
    sheets = files.workbook_rows(landed.filter(kind.isin("xlsx", "xlsm")), first_sheet_only=True)
    sheets = sheets.filter("place IS NOT NULL OR error IS NOT NULL").select("file_id", F.lit(0).alias("piece"), "place", "cells", "error")
    delimited.union(sheets).write.parquet(f"{work}/read")
    read = spark.read.parquet(f"{work}/read")

    found = read.groupBy("file_id").agg(F.count("place").alias("n"), F.max("error").alias("error"))
    reason = (F.when(~kind.isin("csv", "xlsx", "xlsm"), "unsupported").when(F.col("error").isNotNull() | F.col("n").isNull(), "unreadable"))
    states = landed.drop("content").join(found, "file_id", "left").withColumn("reason", reason)
    states.write.parquet(f"{work}/states")
    states = spark.read.parquet(f"{work}/states")

    batch = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
    good = read.join(states.filter("reason IS NULL").select("file_id"), "file_id", "left_semi")
    store.log.write(f"rows-{batch}", files.numbered_rows(good))
    rows = store.log.read(f"rows-{batch}", schema=ROWS)
    headers = rows.filter("row_index = 0").select("file_id", F.posexplode("cells").alias("ordinal", "header"))
    store.log.write(f"headers-{batch}", headers.select("file_id", (F.col("ordinal") + 1).alias("ordinal"), "header"))
    width = rows.filter("row_index = 0").select("file_id", F.size("cells").alias("columns"))
    store.log.write(f"files-{batch}", states.join(width, "file_id", "left").select(
        "file_id", "file_name", "landed_at", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"), "reason",
        F.when(F.col("reason").isNull(), F.col("n") - 1).alias("rows"), "columns"))
    return store.rows()


def load_workbook_templates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List what every sheet of the landed workbooks holds, and load the header template.

    Rows: file_id, sheet_no, sheet_name, headers (the first row with filled cells), data_rows
    and, for a template sheet, template_targets (the filled cells of its first column below
    the header).  Written besides: ``templates`` (per workbook whether it is unreadable, and
    if so why, or its template sheet missing, empty or valid) and ``target_headers`` of the
    first valid template by landing time.
    """
    log = CommitLog(spark, out_dir or job_dir(spark, "workbook_templates", data_dir))
    landed = read_table(spark, data_dir, "landing_files").filter(extension(F.col("file_name")).isin("xlsx", "xlsm"))
    work = run_dir(spark, "workbook-templates")
    files.workbook_rows(landed).write.parquet(f"{work}/read")
    read = spark.read.parquet(f"{work}/read")
    damaged = read.groupBy("file_id").agg(F.max("error").alias("error"))

    filled = F.filter("cells", lambda c: c != "")
    rows = read.filter("sheet_no IS NOT NULL").withColumn("filled", F.when(F.size(filled) > 0, filled))
    place = F.when(F.col("filled").isNotNull(), F.col("place"))
    # A sheet has at most 2**20 rows, so a template's targets fit in one row.
    target = F.when((F.col("sheet_name") == TARGET_SHEET) & (F.get("cells", F.lit(0)) != ""), F.struct("place", F.get("cells", F.lit(0)).alias("cell")))
    sheets = rows.groupBy("file_id", "sheet_no", "sheet_name").agg(
        F.min(place).alias("first"), F.count("filled").alias("n"), F.min_by("filled", place).alias("headers"), F.collect_list(target).alias("targets"))
    below = F.transform(F.filter(F.array_sort("targets"), lambda t: t["place"] > F.col("first")), lambda t: t["cell"])
    sheets = sheets.join(damaged.filter("error IS NULL"), "file_id", "left_semi").select(
        "file_id", "sheet_no", "sheet_name", F.coalesce("headers", F.array().cast("array<string>")).alias("headers"),
        F.greatest(F.col("n") - 1, F.lit(0)).alias("data_rows"), F.when(F.col("sheet_name") == TARGET_SHEET, below).alias("template_targets"))
    log.write("sheets", sheets)
    sheets = log.read("sheets")

    states = landed.drop("content").join(damaged, "file_id", "left").join(
        sheets.groupBy("file_id").agg(F.max_by("template_targets", F.size("template_targets")).alias("targets")), "file_id", "left")
    state = (F.when(F.col("error").isNotNull(), "unreadable").when(F.col("targets").isNull(), "missing")
             .when(F.size("targets") == 0, "empty").otherwise("valid"))
    log.write("templates", states.select("file_id", "file_name", "landed_at", state.alias("template"), F.col("error").alias("reason"), "targets"))
    templates = log.read("templates")
    first = templates.filter("template = 'valid'").orderBy("landed_at", "file_id").limit(1)
    log.write("target_headers", first.select("file_id", F.posexplode("targets").alias("ordinal", "header"))
              .select("file_id", (F.col("ordinal") + 1).alias("ordinal"), "header"))
    return sheets
