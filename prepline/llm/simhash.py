"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its shingles' hashes have it set.
Documents are linked if their fingerprints differ in at most ``max_bits`` bits; groups are
the connected components of these links.

The search is a generalised pigeonhole.  The 64 bits are split into partitions that hold
correlated bits together.  Each partition gets a threshold of its own; thresholds add up to
``max_bits - partitions + 1``, so two fingerprints within ``max_bits`` agree within the
threshold of at least one partition.  Dynamic programming chooses the thresholds with the
fewest probes and estimated candidates.  Candidates that share a probe key are verified on
all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.llm.components import stars
from prepline.llm.words import map_batches
from prepline.operators.components import connected_components
from prepline.session import run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PARTITIONS = 2
# Fingerprints compared at once; larger groups are cut into blocks that meet pairwise.
BLOCK = 4096
# One fingerprint in so many is looked at to find the keys whose groups need blocks.
SAMPLED = 64
# Links held before they are reduced to stars.
LINKS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = min(shingle_words, len(words))
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[n - 1:])), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[lo:lo + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint as a signed long."""

    def run(batch: pa.RecordBatch) -> dict:
        prints = np.array([fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "print": prints.view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {dict(docs.dtypes)['doc_id']}, print long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and in how many of them each pair of bits is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((64, 64)), 0
        for batch in batches:
            column = np.ascontiguousarray(batch.column("print").to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(column, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, 4096)), pa.array([n, *total.astype(np.int64).ravel()])], names=["cell", "n"])

    cells = dict(prints.select("print").mapInArrow(run, "cell long, n long").groupBy("cell").sum("n").collect())
    return cells.get(-1, 0), np.array([cells.get(i, 0) for i in range(4096)], float).reshape(64, 64)


def group_bits(n: int, both: np.ndarray, partitions: int = PARTITIONS) -> list[list[int]]:
    """Split the bits into equal partitions, each grown from the freest bit by the bits
    most correlated with it."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for k in range(partitions):
        group = [min(free, key=lambda i: (abs(share[i] - 0.5), i))]
        free.discard(group[0])
        while len(group) < 64 * (k + 1) // partitions - 64 * k // partitions:
            best = max(sorted(free), key=lambda i: linked[i, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], budget: int) -> list[int]:
    """Thresholds (-1 leaves a partition out) that add up to ``budget`` at the least total
    cost; ``costs[p][t + 1]`` is the cost of threshold t in partition p."""
    best = {0: (0.0, [])}
    for row in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(row, start=-1):
                option = (cost + more, [*chosen, t])
                if spent + t not in new or option < new[spent + t]:
                    new[spent + t] = option
        best = new
    return best[budget][1]


def masks(groups: list[list[int]], thresholds: list[int]) -> list[int]:
    """The bits that each probe key keeps: for threshold t, all ways to leave out t bits of
    a partition, since two values within t bits agree on one of them."""
    whole = [sum(1 << b for b in g) for g in groups]
    return [m & ~sum(1 << b for b in left) for m, g, t in zip(whole, groups, thresholds, strict=True) if t >= 0
            for left in combinations(g, t)]


def plan_probes(prints: DataFrame, max_bits: int, partitions: int = PARTITIONS) -> list[int]:
    """Probe masks for the distinct fingerprints ``prints``."""
    n, both = bit_statistics(prints)
    groups = group_bits(n, both, partitions)
    whole = [sum(1 << b for b in g) for g in groups]
    signed = [m - (1 << 64) if m >> 63 else m for m in whole]
    pairs = [0.0] * partitions
    counted = (prints.select(F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("part", "key"))
               .groupBy("part", "key").count().groupBy("part").agg(F.sum(F.expr("count * (count - 1) / 2.0")).alias("pairs")))
    for part, found in counted.collect():
        pairs[part] = float(found)
    share = both.diagonal() / max(n, 1)
    apart = np.clip(2 * share * (1 - share), 0, 0.999)
    odds = apart / (1 - apart)
    costs = []
    for g, same in zip(groups, pairs, strict=True):
        # Pairs that differ in t bits, as multiples of those that agree, taking bits as independent.
        row, likely = [0.0], np.zeros(max_bits + 1)
        likely[0] = 1
        for b in g:
            likely[1:] += likely[:-1] * odds[b]
        for t in range(max_bits + 1):
            row.append(max(n, 1) * comb(len(g), t) + same * likely[:t + 1].sum())
        costs.append(row)
    return masks(groups, allocate_thresholds(costs, max_bits - partitions + 1))


def verify_groups(keys: np.ndarray, sides: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int):
    """Links between rows of the same key, sorted by key, as stars.  Within a key, rows of
    two blocks (sides 1 and 2) are only compared across; side 0 stands for a whole group."""
    held, size, prints = [], 0, np.ascontiguousarray(prints).view(np.uint64)
    left = np.arange(len(keys))
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        right = left + step
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        near &= (sides[left] == 0) | (sides[left] != sides[right])
        held.append((nodes[left[near]], nodes[right[near]]))
        size += int(near.sum())
        if size > LINKS:
            held = [stars(*map(np.concatenate, zip(*held, strict=True)))]
            size = len(held[0][0])
    return stars(*map(np.concatenate, zip(*held, strict=True))) if size else (nodes[:0], nodes[:0])


def near_links(prints: DataFrame, max_bits: int, partitions: int = PARTITIONS) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs of ``prints`` (print, node) within
    ``max_bits`` bits, with less than one link per fingerprint and probe."""
    probes = plan_probes(prints, max_bits, partitions)
    signed = [m - (1 << 64) if m >> 63 else m for m in probes]
    keyed = prints.select("print", "node", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("probe", "bits"))
    keyed = keyed.select("print", "node", F.xxhash64("probe", "bits").alias("key"))
    # Groups that look larger than a block are dealt out in pairs of blocks.  The sample only
    # sets the number of blocks; every pair meets whatever that number is.
    large = (keyed.filter(F.pmod(F.xxhash64("print"), F.lit(SAMPLED)) == 0).groupBy("key").count()
             .filter(F.col("count") * SAMPLED > BLOCK).select("key", F.ceil(F.col("count") * SAMPLED / BLOCK).cast("int").alias("blocks")))
    path = run_dir(prints.sparkSession, "simhash-blocks")
    large.write.parquet(path)
    large = prints.sparkSession.read.parquet(path)
    few = large.count()
    if few:
        keyed = keyed.join(F.broadcast(large) if few < 100_000 else large, "key", "left")
        own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
        other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
        keyed = (keyed.withColumn("own", F.coalesce(own, F.lit(-1))).withColumn("other", other)
                 .select("print", "node", F.when(F.col("other") < 0, F.col("key")).otherwise(
                             F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"),
                         F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).cast("byte").alias("side")))
    else:
        keyed = keyed.withColumn("side", F.lit(0).cast("byte"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = ["key", "side", "print", "node"], None
        for batch in batches:
            now = [batch.column(x).to_numpy(zero_copy_only=False) for x in names]
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
            last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            rest = [x[last:] for x in now]
            if last:
                yield links(*(x[:last] for x in now))
        if rest is not None:
            yield links(*rest)

    def links(keys, sides, values, nodes) -> pa.RecordBatch:
        a, b = verify_groups(keys, sides, values, nodes, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    component_id is the smallest doc_id of the row's group.  NULL and empty texts have the
    fingerprint 0 and are linked like any other.  Rows without doc_id get a fingerprint and
    their group's smallest doc_id, or NULL if it has none.  Repeated rows come back as often
    as they occur; other columns are left out.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    with_fingerprints(docs, shingle_words).write.parquet(f"{path}/prints")
    marked = spark.read.parquet(f"{path}/prints")
    marked.groupBy("print").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    near_links(distinct.select("print", F.col("print").alias("node")), max_bits).distinct().write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    groups = distinct.withColumn("group", F.col("print"))
    if links.head(1):
        found = connected_components(links).select(F.col("node").alias("print"), "component")
        groups = distinct.join(found, "print", "left").withColumn("group", F.coalesce("component", "print"))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    names = groups.select("print", "group").join(smallest, "group").select("print", "component_id")
    return marked.join(names, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return group_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
