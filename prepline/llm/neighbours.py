"""Approximate nearest neighbours by low-dimensional stable projections.

Vectors are projected with a fixed Gaussian matrix.  A kd-tree over the projections yields
neighbours of a query in order of projected distance; each is verified on the original
vectors.  The squared ratio of projected to true distance follows a chi-square distribution,
so the search ends once a vector closer than the current k-th best would be this far away in
the projection with a chance under ``MISSED``.

Nearness is the cosine; on vectors of length one it orders like the Euclidean distance.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 5
# Even, so that the chi-square distribution has a closed form.
PROJECTED = 8
MISSED = 0.01
LEAF = 64
# Rows and queries that meet in one task.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 14, 1 << 12
QUERIES_PER_STEP = 64
QUERY_STRIDE = 50


def chi_square_limit(missed: float, degrees: int = PROJECTED) -> float:
    """The value a chi-square variable exceeds with the chance ``missed`` (even degrees)."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        term = total = exp(-x / 2)
        for k in range(1, degrees // 2):
            term *= x / 2 / k
            total += term
        low, high = (x, high) if total > missed else (low, x)
    return high


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that splits the widest dimension at its median."""
    stack, leaves = [np.arange(len(points))], []
    while stack:
        rows = stack.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        order = np.argsort(points[rows, widest], kind="stable")
        stack += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
    return leaves


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           k: int = NEAREST, missed: float = MISSED) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of each query's ``k`` nearest vectors, filled up with -inf."""
    projection = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTED))
    lengths, query_lengths = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    low_points = (vectors / lengths[:, None]) @ projection
    low_queries = (queries / query_lengths[:, None]) @ projection
    leaves = kd_leaves(low_points)
    # Short leaves repeat their last row with an id that never counts.
    width = max(map(len, leaves))
    rows = np.stack([np.pad(x, (0, width - len(x)), mode="edge") for x in leaves])
    real = np.arange(width) < np.array([len(x) for x in leaves])[:, None]
    # Cosines in single precision, wrong by less than ``error``, rule out most vectors of a leaf.
    rough = np.empty((*rows.shape, vectors.shape[1]), np.float32)
    for place, x in zip(rough, rows):
        place[:] = vectors[x] / lengths[x, None]
    rough_queries = (queries / query_lengths[:, None]).astype(np.float32)[:, :, None]
    error = 4 * (vectors.shape[1] + 1) * np.finfo(np.float32).eps
    floor = np.stack([low_points[x].min(axis=0) for x in leaves])
    ceiling = np.stack([low_points[x].max(axis=0) for x in leaves])
    limit = chi_square_limit(missed)
    best_ids = np.zeros((len(queries), k), ids.dtype)
    best = np.full((len(queries), k), -np.inf)
    for lo in range(0, len(queries), QUERIES_PER_STEP):
        part = slice(lo, lo + QUERIES_PER_STEP)
        gap = np.maximum(np.maximum(floor - low_queries[part, None], low_queries[part, None] - ceiling), 0)
        gap = (gap * gap).sum(axis=2)
        order = np.argsort(gap, axis=1, kind="stable")
        live = np.arange(len(gap))
        for step in range(len(leaves)):
            leaf = order[live, step]
            # Squared distance of unit vectors with the k-th best cosine.
            reach = np.maximum(2 - 2 * best[lo + live, -1], 0)
            go = gap[live, leaf] <= limit * reach + 1e-9
            live, leaf = live[go], leaf[go]
            if not len(live):
                break
            at = lo + live
            able = ~((rough[leaf] @ rough_queries[at])[:, :, 0] < best[at, -1:] - error)
            able &= real[leaf] & (ids[rows[leaf]] != query_ids[at][:, None])
            some = able.any(axis=1)
            found, at, able = rows[leaf[some]], at[some], able[some]
            score = np.full(found.shape, -np.inf)
            row, asked = found[able], at[np.nonzero(able)[0]]
            product = vectors[row]
            product *= queries[asked]
            score[able] = product.sum(axis=1) / (lengths[row] * query_lengths[asked])
            scores = np.concatenate((best[at], score), axis=1)
            names = np.concatenate((best_ids[at], ids[found]), axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[at], best_ids[at] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best_ids, best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of ``vectors`` for every
    row of ``queries`` (both vec_id, embedding), ties to the smaller vec_id.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part, nor do rows
    without vec_id.  Vectors only meet others of the same dimension.  Repeated rows count
    once, and rows with the query's own vec_id are no candidates.  Every query meets every
    row in blocks of bounded size.
    """

    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return df.filter(F.col("vec_id").isNotNull() & fine).select("vec_id", "embedding").distinct().withColumn("size", F.size("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    row_blocks = -(-vectors.count() // ROWS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def meet(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id", kind="stable")
        names = asked["vec_id"].to_numpy()
        ids, scores = search(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float), names, np.stack(asked["embedding"]).astype(float), k)
        found = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(names, k)[found.ravel()], "vec_id": ids[found], "score": scores[found]})

    keys = ["size", "row_block", "query_block"]
    found = (dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys))
             .applyInPandas(meet, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest ``embeddings`` of every row whose vec_id is divisible by ``QUERY_STRIDE``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0))
