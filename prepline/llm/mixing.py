"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash.  A source takes whole copies of all its documents as often
as its target allows, and one more copy of the documents whose hash is under the source's
threshold.  Thresholds come from histograms of words per source and hash bucket: the bucket
where the running sum passes the budget is split again, and only it, until one document
marks the border.  The mix is then a plain filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepline.llm.words import word_count
from prepline.session import run_dir

# Weights of the sources in code-point order, repeating; sources without a name come last.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Hashes have 60 bits and each histogram level looks at 12 of them.
HASH_BITS, LEVEL_BITS = 60, 12


def source_key(source: Column) -> Column:
    """A key that is never NULL and tells a missing source from any named one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def document_hash(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words per source: shares by weight of all words, at most ``most_copies`` times
    a source's own, the excess shared again by weight.

    With the sources in order of limit over weight, the level all unlimited sources reach is
    the largest of (words left) / (weight left).  The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = (sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_copies))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(before), F.lit(0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("reached", (F.sum("source_size").over(every) - spent) / (F.sum("weight").over(every) - used))
    target = F.least(F.col("limit").cast("double"), F.max("reached").over(every) * F.col("weight"))
    return rows.select("key", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source key: source_size, target, copies (whole ones) and cut, the hash under which
    documents are taken once more."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "mixing")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sizes = written(docs.select(source_key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"),
                                document_hash(F.col("doc_id"), F.col("text")).alias("hash")), "sizes")
    targets = written(source_targets(sizes, weights, most_copies)
                      .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))), "targets")
    border = targets.select("key", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        inside = (sizes.withColumn("bucket", F.shiftright("hash", shift + LEVEL_BITS)).join(border.select("key", "bucket"), ["key", "bucket"])
                  if level > 1 else sizes)
        histogram = inside.groupBy("key", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        # At most 4096 buckets per source.
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        border = written(histogram.withColumn("upto", upto).join(border.select("key", "budget"), "key")
                         .filter((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("size") <= F.col("budget")))
                         .withColumn("budget", F.col("budget") - F.col("upto") + F.col("size")).drop("upto"), f"border-{level}")
        if not border.filter("low < high").head(1):
            break
    # The border document is taken if that brings the source closer to its target.
    cut = F.col("high") + F.when(2 * F.col("budget") >= F.col("size"), 1).otherwise(0)
    # Where whole copies reach the target, no document is taken once more, not even one without words.
    short = F.col("target") > F.col("copies") * F.col("source_size")
    return written(targets.join(border.select("key", cut.alias("cut")), "key", "left").withColumn("cut", F.when(short, F.col("cut"))), "plan")


def copies_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with its source's ``plan`` and its ``taken`` copies."""
    more = F.when(document_hash(F.col("row.doc_id"), F.col("row.text")) < F.col("plan.cut"), 1).otherwise(0)
    return (docs.select(F.struct("*").alias("row"), source_key(F.col("source")).alias("key"))
            .join(plan.select("key", F.struct("*").alias("plan")), "key")
            .select("row", "plan", (F.col("plan.copies") + more).alias("taken")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs``, in all its columns, as often as it is taken.

    NULL and empty texts have no words and are taken like the others.  Rows equal in doc_id
    and text share a hash and are taken together.  An empty table gives an empty mix.
    """
    return copies_taken(docs, plan_mix(docs)).filter("taken > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("taken").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    size = word_count(F.col("row.text"))
    return copies_taken(docs, plan_mix(docs)).select(
        "row.doc_id", size.alias("size"), "plan.source_size", "plan.target", (size * F.col("taken")).alias("taken"))
