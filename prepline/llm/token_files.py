"""Token-id files: every document's ids, Simple-8b coded, in ascending document order.

A file set is a folder of Parquet files, which Spark commits as a whole, with one row per
document:

  doc_id, n_tokens
  part, part_start   file number in document order, and the ids before this row in that file
  words              64-bit little-endian Simple-8b words
  offsets            32-bit word offset of each block of 1024 ids
  escapes            64-bit values of 60 bits or more
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepline.llm.simple8b import decode, encode
from prepline.llm.tokens import encoder, with_end
from prepline.llm.words import map_batches
from prepline.session import run_dir

END_ID = 2
# Documents coded in one numpy step.
DOCUMENTS_PER_STEP = 512


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids to the new folder ``path``.

    NULL and empty texts hold only ``end_id``.  Rows without doc_id come first, rows with the
    same doc_id stand in the order of their texts' hashes, and other columns are left out.
    """
    kind = dict(docs.dtypes)["doc_id"]
    fields = f"doc_id {kind}, n_tokens long, part int, part_start long, words binary, offsets binary, escapes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, written = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for whole in batches:
            for lo in range(0, whole.num_rows, DOCUMENTS_PER_STEP):
                batch = whole.slice(lo, DOCUMENTS_PER_STEP)
                ids, lengths = with_end(*tokenizer.encode(batch.column("text").to_pylist()), end_id)
                coded = encode(ids, lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(lengths), pa.array(np.full(len(lengths), part, np.int32)),
                    pa.array(written + np.cumsum(lengths) - lengths),
                    *(pa.array([x[i].tobytes() for x in coded], pa.binary()) for i in range(3)),
                ], names=["doc_id", "n_tokens", "part", "part_start", "words", "offsets", "escapes"])
                written += int(lengths.sum())

    ordered = docs.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered.mapInArrow(run, fields).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a file set with ``start``, the ids of all documents before each row."""
    rows = spark.read.parquet(path)
    # One row per file: small enough for a single window and for every task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("part_start")).drop("base")


def ids_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows of a file set one after the other, as unsigned 32-bit integers, and
    the number of each row's."""
    parts = [[np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
             for name, kind in (("words", "<u8"), ("offsets", "<u4"), ("escapes", "<u8"))]
    lengths = rows.column("n_tokens").to_numpy()
    return decode(list(zip(*parts, strict=True)), lengths).astype("<u4"), lengths


def checksum_batch(batch: pa.RecordBatch) -> dict:
    ids, lengths = ids_of(batch)
    ends = np.cumsum(lengths)
    sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
    return {"doc_id": batch.column("doc_id"), "start": batch.column("start"),
            "n_tokens": batch.column("n_tokens"), "ids_crc32": np.array(sums, np.int64)}


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and return each document's place, length and
    checksum as read back from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return map_batches(read_token_files(spark, path), checksum_batch,
                       f"doc_id {dict(docs.dtypes)['doc_id']}, start long, n_tokens long, ids_crc32 long",
                       DOCUMENTS_PER_STEP)
