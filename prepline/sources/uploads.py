"""Uploaded files: type classification, staging of their rows, manifests.

An upload is described by three tables: ``uploads`` (one row per file),
``upload_headers`` (its header row, one row per column) and ``upload_rows`` (its
data rows as arrays of cell texts).  A file is *loaded* when its extension is a
supported type and it produced a header row; the rest are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepline.functions.tokens import is_token

CSV_EXTENSIONS = ("csv",)
EXCEL_EXTENSIONS = ("xls", "xlsx", "xlsm")


def extension(name: Column) -> Column:
    """Text after the last dot, lower-cased; '' when there is no dot."""
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def file_type(name: Column) -> Column:
    ext = extension(name)
    return (F.when(ext.isin(*CSV_EXTENSIONS), F.lit("csv"))
            .when(ext.isin(*EXCEL_EXTENSIONS), F.lit("excel"))
            .otherwise(F.lit("unknown")))


def detect_file_types(uploads: DataFrame) -> DataFrame:
    """(file_id, extension, file_type) per uploaded file."""
    return uploads.select("file_id", extension(F.col("file_name")).alias("extension"),
                          file_type(F.col("file_name")).alias("file_type"))


def header_files(headers: DataFrame) -> DataFrame:
    """(file_id, columns): files that produced a header row, with its width."""
    return headers.groupBy("file_id").agg(F.count(F.lit(1)).alias("columns"))


def staged_rows(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One copy per (file_id, row_index): the one received first.

    ``min`` of a (received_at, cells) struct is a partial aggregate, so a row that
    arrived many times costs one record per map task before the shuffle.  ``also`` names
    columns that follow from these two and are kept."""
    first = F.min(F.struct("received_at", "cells"))
    return (rows.groupBy("file_id", *also, "row_index").agg(first.alias("__f"))
            .select("file_id", "row_index", *also, F.col("__f.cells").alias("cells"),
                    F.col("__f.received_at").alias("received_at")))


def row_counts(staged: DataFrame) -> DataFrame:
    """(file_id, rows): distinct row_index values per file."""
    return staged.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))


def classify(uploads: DataFrame, headers: DataFrame, staged: DataFrame) -> DataFrame:
    """Ingest status per uploaded file: loaded, or rejected (unsupported/unreadable)."""
    hf = header_files(headers)
    rc = row_counts(staged)
    j = uploads.select("file_id", "file_name").join(hf, "file_id", "left").join(rc, "file_id", "left")
    ftype = file_type(F.col("file_name"))
    status = F.when(ftype == "unknown", "rejected").when(F.col("columns").isNull(), "rejected").otherwise("loaded")
    reason = F.when(ftype == "unknown", "unsupported").when(F.col("columns").isNull(), "unreadable")
    loaded = status == "loaded"
    return j.select("file_id", "file_name", ftype.alias("file_type"), status.alias("status"), reason.alias("reason"),
                    F.when(loaded, F.coalesce(F.col("rows"), F.lit(0))).cast("bigint").alias("rows"),
                    F.when(loaded, F.col("columns")).cast("bigint").alias("columns"))


def loaded_files(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Uploads with a supported type and a header row (all uploads columns)."""
    hf = header_files(headers)
    return uploads.where(file_type(F.col("file_name")) != "unknown").join(hf, "file_id", "left_semi")


def file_manifest(uploads: DataFrame, headers: DataFrame, staged: DataFrame) -> DataFrame:
    """Loaded files: name, upload time, rows, columns and header names in order."""
    files = loaded_files(uploads, headers)
    cols = headers.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("columns"),
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "header"))), lambda s: s["header"])
        .alias("column_names"))
    rc = row_counts(staged)
    return (files.join(cols, "file_id").join(rc, "file_id", "left")
            .select("file_id", F.col("file_name").alias("filename"), F.col("uploaded_at").alias("upload_date"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.col("columns").cast("bigint"),
                    "column_names"))


def extended_manifest(headers: DataFrame, staged: DataFrame) -> DataFrame:
    """Per header row: missing cells over the file's rows (NULL, token or absent) and
    the file's duplicate row count."""
    rc = row_counts(staged)
    present = (staged.select("file_id", F.posexplode("cells").alias("pos", "cell"))
               .where(F.col("cell").isNotNull() & ~is_token(F.col("cell")))
               .groupBy("file_id", (F.col("pos") + 1).alias("ordinal")).agg(F.count(F.lit(1)).alias("present")))
    dup = (staged.groupBy("file_id", "cells").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("file_id").agg((F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows")))
    return (headers.join(rc, "file_id", "left").join(present, ["file_id", "ordinal"], "left")
            .join(dup, "file_id", "left")
            .select("file_id", "ordinal", "header",
                    (F.coalesce("rows", F.lit(0)) - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows")))


def batch_summary(uploads: DataFrame, headers: DataFrame, staged: DataFrame) -> DataFrame:
    """Per batch with loaded files: file count, total rows, sorted file names."""
    files = loaded_files(uploads, headers).join(row_counts(staged), "file_id", "left")
    return files.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.array_sort(F.collect_list("file_name")).alias("file_names"))


def header_matrix(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Per batch: every header seen in any of its files x every file with a header
    row, marked Present or Missing.  The output is the matrix itself, so its size
    is headers x files of one batch; it is built by equi-joins on batch_id."""
    h = headers.join(uploads.select("file_id", "batch_id"), "file_id")
    files = h.select("batch_id", "file_id").distinct()
    names = h.where(F.col("header").isNotNull()).select("batch_id", "header").distinct()
    have = h.where(F.col("header").isNotNull()).select("file_id", "header").distinct().withColumn("__p", F.lit(True))
    grid = names.join(files, "batch_id")
    return (grid.join(have, ["file_id", "header"], "left")
            .select("batch_id", "header", "file_id",
                    F.when(F.col("__p"), "Present").otherwise("Missing").alias("status")))


def preview(staged: DataFrame, n: int = 10) -> DataFrame:
    """First and last ``n`` rows of each file by row_index.  ``row_number() <= n``
    per file is planned as a group limit inside each map task, so even a file
    holding a large share of all rows sends only n rows per task to the shuffle."""
    wh = Window.partitionBy("file_id").orderBy(F.asc("row_index"))
    wt = Window.partitionBy("file_id").orderBy(F.desc("row_index"))
    head = (staged.withColumn("rank", F.row_number().over(wh)).where(F.col("rank") <= n)
            .select("file_id", F.lit("head").alias("position"), "rank", "row_index", "cells"))
    tail = (staged.withColumn("rank", F.row_number().over(wt)).where(F.col("rank") <= n)
            .select("file_id", F.lit("tail").alias("position"), "rank", "row_index", "cells"))
    return head.unionByName(tail).withColumn("rank", F.col("rank").cast("int"))
