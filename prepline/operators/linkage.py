"""Record linkage: results that were probably entered more than once, though not letter for letter.

Two results are linked if place is equal, time, name and amount are close.  Closeness of time
and amount is found through cells: a cell is as wide as two results may be apart, so all
results of a cell are linked, and others are linked only across neighbouring cells.  For
these, the cells' extremes nearly always decide.  So no pairs of results are formed, however
many results a place has or however often one was entered, and no link is missed.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepline.functions.text import clean_text
from prepline.functions.tokens import MISSING_TOKENS
from prepline.operators.components import connected_components
from prepline.operators.quality import similar_values
from prepline.session import run_dir

MINUTES_APART, SHARE_APART, NAME_SIMILARITY = 10, 0.01, 0.8
# Shares this close to the limit, relative to it, count as inside.
TOLERANCE = 1e-9
APART = MINUTES_APART * 60_000_000
NEAR_SHARE = SHARE_APART * (1 + TOLERANCE)
CELL = ["place", "name", "time_cell", "kind", "amount_cell"]


def comparable_text(text: Column) -> Column:
    """Text without regard to case and spacing; missing tokens and blanks are NULL."""
    plain = F.lower(clean_text(text))
    return F.when(~plain.isin(*{t.lower() for t in MISSING_TOKENS}), plain)


def microseconds(at: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone is."""
    minutes = (F.unix_date(at.cast("date")) * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")


def amounts_near(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= F.greatest(a, b) * NEAR_SHARE


def with_cells(records: DataFrame) -> DataFrame:
    """(id, at, amount, ``CELL``) of records (id, place, name, at, amount) that can be linked.
    ``amount`` becomes its absolute value; amounts of different ``kind`` are never close."""
    amount = F.nanvl("amount", F.lit(None).cast("double"))
    size, infinity = F.abs(amount), float("inf")
    kind = (F.when(amount.isNull(), "missing").when(size == 0, "zero").when(size == infinity, F.when(amount > 0, "+inf").otherwise("-inf"))
            .when(amount > 0, "+").otherwise("-"))
    graded = size.isNotNull() & (size > 0) & (size < infinity)
    level = F.when(graded, F.floor(F.log(size) / -log(1 - NEAR_SHARE))).otherwise(F.lit(0))
    at = microseconds(F.col("at"))
    return (records.filter("place IS NOT NULL AND name IS NOT NULL AND at IS NOT NULL").dropDuplicates(["id"])
            .select("id", at.alias("at"), size.alias("amount"), "place", "name", F.floor(at / APART).alias("time_cell"), kind.alias("kind"),
                    level.cast("long").alias("amount_cell")))


def neighbouring_cells(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of cells (a, b, later, larger) that may hold linked results: ``later`` and
    ``larger`` say on which side b lies.  ``names`` has pairs of similar names."""
    graded = F.col("kind").isin("+", "-")
    steps = F.array(*[F.struct(F.lit(t).alias("later"), F.lit(s).alias("larger")) for t in (-1, 0, 1) for s in (-1, 0, 1)])
    own = F.filter(steps, lambda s: (s["later"] > 0) | ((s["later"] == 0) & (s["larger"] > 0)))
    inner = ["node", "first", "last", "least", "most"]
    source = cells.select(F.struct(*inner).alias("a"), *CELL)
    same = source.withColumn("step", F.explode(own))
    other = source.join(names, source["name"] == names["value1"]).select("a", "place", F.col("value2").alias("name"), *CELL[2:], F.explode(steps).alias("step"))
    wanted = (same.unionByName(other).filter(graded | (F.col("step.larger") == 0))
              .select("a", "step.*", "place", "name", (F.col("time_cell") + F.col("step.later")).alias("time_cell"), "kind",
                      (F.col("amount_cell") + F.col("step.larger")).alias("amount_cell")))
    return wanted.join(cells.select(F.struct(*inner).alias("b"), *CELL), CELL).select("a", "b", "later", "larger")


def corner_links(pairs: DataFrame, results: DataFrame) -> DataFrame:
    """Those of ``pairs`` of cells that touch at a corner only and hold a linked pair.

    Results of both cells are put in the order of time, those of a by the latest time that
    they reach; the closest amount of b so far then decides for each result of a."""
    sides = F.explode(F.array(F.struct(F.col("a.node").alias("node"), F.lit(1).alias("reaches")), F.struct(F.col("b.node").alias("node"), F.lit(0).alias("reaches"))))
    points = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), "later", "larger", sides.alias("side")).select("*", "side.*").join(results, "node")
    place = F.col("at") * F.col("later") + F.col("reaches") * APART
    amount = F.col("amount") * F.col("larger")
    so_far = Window.partitionBy("a", "b").orderBy("place", "reaches").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closest = F.abs(F.min(F.when(F.col("reaches") == 0, amount)).over(so_far))
    return (points.withColumn("place", place).withColumn("closest", closest)
            .filter((F.col("reaches") == 1) & amounts_near(F.col("amount"), F.col("closest"))).select("a", "b").distinct())


def link_records(records: DataFrame) -> DataFrame:
    """Groups of linked records: (id, group_id, group_size) for every record in a group of two
    or more, where group_id is the group's smallest id.

    ``records`` has id, place, name (both as ``comparable_text``), at and amount.  Records are
    linked if place is equal, times are at most ten minutes apart, names have a similarity of
    at least 0.8, and amounts are equal, both missing or at most 1 % of the larger apart."""
    spark, path = records.sparkSession, run_dir(records.sparkSession, "linkage")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    results = written(with_cells(records), "results")
    cells = written(results.groupBy(*CELL).agg(
        F.min("id").alias("node"), F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.min("amount").alias("least"), F.max("amount").alias("most")), "cells")
    counts = written(cells.groupBy(F.col("name").alias("value")).agg(F.count("*").alias("n")), "counts")
    # Similarity depends on the order of the two texts; with equal counts it is that of the alphabet.
    alike = similar_values(counts.select(F.lit("name").alias("column_name"), "value", F.lit(1).alias("n")), NAME_SIMILARITY, min_length=1)
    alike = alike.select(F.array("value1", "value2").alias("pair"), F.explode(F.array("value1", "value2")).alias("value")).join(counts, "value")
    names = written(alike.groupBy("pair").agg(F.min_by("value", F.struct("n", "value")).alias("value1"), F.max_by("value", F.struct("n", "value")).alias("value2"))
                    .drop("pair"), "names")

    a, b = F.col("a"), F.col("b")
    gap = F.when(F.col("later") > 0, b["first"] - a["last"]).when(F.col("later") < 0, a["first"] - b["last"]).otherwise(F.lit(0))
    near = (F.when(F.col("larger") > 0, amounts_near(a["most"], b["least"])).when(F.col("larger") < 0, amounts_near(a["least"], b["most"]))
            .otherwise(F.lit(True)))
    touching = written(neighbouring_cells(cells, names).filter((gap <= APART) & near), "touching")
    corner = (F.col("later") != 0) & (F.col("larger") != 0)
    nodes = results.join(cells.select("node", *CELL), CELL)
    links = touching.filter(~corner).select(a["node"].alias("a"), b["node"].alias("b"))
    links = written(links.union(corner_links(touching.filter(corner), nodes.select("node", "at", "amount"))), "links")

    groups = cells.select("node", "n", F.col("node").alias("group_id"))
    if links.head(1):
        found = connected_components(links)
        groups = cells.join(found, "node", "left").select("node", "n", F.coalesce("component", "node").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.sum("n").alias("group_size")).filter("group_size > 1")
    return nodes.select("id", "node").join(groups.join(sizes, "group_id").select("node", "group_id", "group_size"), "node").drop("node")
