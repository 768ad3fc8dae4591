"""Connected components of a large graph as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepline.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Every round hooks each node to its smallest neighbour, follows the hooks to their ends
    and contracts the graph to those ends, so the number of nodes at least halves.  All
    steps are grouped minima and joins; each round's tables are written to the shared work
    folder, which cuts the lineage and survives lost executors.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    labels, turn = None, 0
    while True:
        # Both ends of every link get their smallest neighbour; hooks only point downwards.
        hooks = (links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
                 .select(F.col("a").alias("node"), F.least("a", "b").alias("up")))
        hooks = written(hooks, f"hooks-{turn}-0")
        jump = 0
        while True:
            jump += 1
            ends = hooks.select(F.col("node").alias("up"), F.col("up").alias("next"))
            moved = written(hooks.join(ends, "up").select("node", F.col("next").alias("up"), (F.col("next") != F.col("up")).alias("moved")),
                            f"hooks-{turn}-{jump}")
            hooks = moved.select("node", "up")
            if not moved.filter("moved").head(1):
                break
        if labels is None:
            labels = hooks.select("node", F.col("up").alias("component"))
        else:
            onward = hooks.select(F.col("node").alias("component"), "up")
            labels = written(labels.join(onward, "component", "left").select("node", F.coalesce("up", "component").alias("component")),
                             f"labels-{turn}")
        links = written(links.join(hooks.select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
                        .join(hooks.select(F.col("node").alias("b"), F.col("up").alias("y")), "b")
                        .filter("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(),
                        f"links-{turn}")
        turn += 1
        if not links.head(1):
            return labels
