"""Exact late-row rule in arrival order.

A row is late when its event time is more than ``delay`` before the largest
event time among rows that arrived strictly earlier.  Spark's watermark applies
the same rule at micro-batch granularity; this evaluates it row by row inside a
batch, starting from the maximum carried over from earlier batches.

The running maximum is distributed: rows are sorted in ranges of arrival order and
cut into blocks of consecutive rows, so a bulk load that lands within a minute is
many blocks.  The maxima of the blocks before come from a small table (one row per
block), and a window inside each block supplies the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepline.session import run_dir

# Blocks hold at most two to the power of this many rows.
BLOCK_BITS = 20


def mark_late(df: DataFrame, event: str, order: list[str], delay: dt.timedelta,
              prior_max: dt.datetime | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``df`` with ``__late`` (boolean) and ``__prev_max`` (max event time of
    strictly earlier arrivals, including ``prior_max``).  The sorted rows are stored, so
    pass only the columns that are needed."""
    path = run_dir(df.sparkSession, "arrival-order")
    # The numbers that Spark gives rows count up within a range, and from range to range.
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("__at", F.monotonically_increasing_id()).write.parquet(path))
    x = df.sparkSession.read.parquet(path).withColumn("__b", F.shiftright("__at", block_bits))
    before = x.groupBy("__b").agg(F.max(event).alias("__bm")).select("__b", F.max("__bm").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    within = Window.partitionBy("__b").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("__within", F.max(event).over(within)).join(before, "__b")
    prior: Column = F.lit(prior_max).cast("timestamp_ntz") if prior_max else F.lit(None).cast("timestamp_ntz")
    prev = F.greatest(F.col("__before"), F.col("__within"), prior)
    late = F.coalesce(F.col(event) < prev - F.make_dt_interval(F.lit(delay.days), F.lit(0), F.lit(0),
                                                              F.lit(delay.seconds)), F.lit(False))
    return x.withColumn("__prev_max", prev).withColumn("__late", late).drop("__at", "__b", "__before", "__within")
