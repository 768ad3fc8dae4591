"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all rows its predecessor kept.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepline.llm import credentials, mixing, packing, quality, simhash
from prepline.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group.

    A row without doc_id stays only if no row of its group has one.  Rows that share a doc_id
    but not the text are documents of their own.
    """
    # Rows without doc_id get one made of their text, above all others.
    made = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 61) - 1))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), made).alias("id"), F.xxhash64("text").alias("hash"))
    groups = simhash.group_documents(keyed.select(F.struct("id", "hash").alias("doc_id"), "row.text"))
    first = groups.filter("doc_id = component_id").select("doc_id.id", "doc_id.hash").distinct()
    # Both steps work on the same key, so whole rows are shuffled once.
    place = F.row_number().over(Window.partitionBy("id", "hash").orderBy(F.xxhash64("row")))
    return keyed.join(first, ["id", "hash"], "left_semi").withColumn("place", place).filter("place = 1").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return credentials.redact_secrets(docs, F.col("source"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix to target weights takes them."""
    return mixing.mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
