"""Removal of long passages that repeat anywhere in a corpus.

The corpus is a sparse de Bruijn graph.  Its nodes are anchors: token k-mers chosen by
content, so that every window of ``WINDOW`` words holds one and equal windows choose the
same.  Its edges are the words from one anchor up to the end of the last window that starts
before the next anchor.  Occurrences of an edge with equal words form a path without
branches, so one of them stands for all.  Only where an anchor repeats but its edge does not
(where paths branch) are single windows compared.  In three steps:

  1. Anchors meet by hash.  Those that repeat stay, each with its coordinates and a digest of
     the words of its edge, read at these coordinates.  Only the digest tells whether the
     edge repeats, so hashes that collide cost time but remove nothing.
  2. Windows of branching edges, and of one occurrence of every repeated edge, meet by the
     digest of their words.
  3. The coordinates of all repeated windows go back to their documents, which drop them.

Repeats are counted with partial aggregation and joined back, so that a very frequent anchor
or passage is spread over many tasks.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.llm.words import map_batches, split_words, window_hashes, word_hashes
from prepline.session import run_dir

WINDOW = 35
ANCHOR_WORDS = 8
# What an anchor's document has to do next: compare its windows, or lend them for comparison
# because its repeated edge is represented by this occurrence, or nothing.
BRANCH, LEND, REPEATED = 1, 2, 3


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's anchors, and for each window start the anchor's index.

    The anchor of a window is its k-mer with the smallest hash, the first of equals.
    """
    span = WINDOW - ANCHOR_WORDS + 1
    kmers = window_hashes(hashes, ANCHOR_WORDS)
    if len(kmers) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Sliding minima by doubling, on (hash, place) packed so that the first of equals wins.
    best, reach = np.arange(len(kmers)), 1
    while reach < span:
        step = min(reach, span - reach)
        a, b = best[:-step], best[step:]
        best = np.where(kmers[b] < kmers[a], b, a)
        reach += step
    places, index = np.unique(best, return_inverse=True)
    return places, index


def edges(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per anchor: its hash, and the first and last window start that chose it.

    The edge runs from the first of these windows to the end of the last, so edges of equal
    words have equal windows.
    """
    places, index = anchors(hashes)
    if not len(places):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.searchsorted(index, np.arange(len(places)))
    return window_hashes(hashes, ANCHOR_WORDS)[places], first, np.append(first[1:], len(index)) - 1


def digests(words: list[bytes], first: np.ndarray, last: np.ndarray) -> list[bytes]:
    """A collision-resistant digest of the words from each window ``first`` to the end of window ``last``."""
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[first].tolist()
    return [blake2b(text[a:b], digest_size=16).digest() for a, b in zip(starts, (ends[last + WINDOW - 1] - 1).tolist(), strict=True)]


def repeat_keys(batch: pa.RecordBatch, counts: list[int]) -> dict:
    """The keys of each text, once for each of its rows."""
    at = pa.array(np.repeat(np.arange(len(counts)), counts))
    return {x: batch.column(x).take(at) for x in ("doc", "twin")}


def anchor_rows(batch: pa.RecordBatch) -> dict:
    nodes, firsts, edge = [], [], []
    for text in batch.column("text").to_pylist():
        words = split_words(text)
        node, first, last = edges(word_hashes(words))
        nodes.append(node)
        firsts.append(first)
        if len(first):
            edge += digests(words, first, last)
    return {"node": np.concatenate(nodes).view(np.int64), "edge": edge, "first": np.concatenate(firsts).astype(np.int32),
            **repeat_keys(batch, [len(x) for x in nodes])}


def window_rows(batch: pa.RecordBatch) -> dict:
    window, starts, states = [], [], []
    for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True):
        words = split_words(text)
        _, first, last = edges(word_hashes(words))
        state = np.zeros(len(first), np.int32)
        state[np.searchsorted(first, [m["first"] for m in marks])] = [m["state"] for m in marks]
        per_window = np.repeat(state, last - first + 1)
        start = np.flatnonzero((per_window == BRANCH) | (per_window == LEND))
        window += digests(words, start, start)
        starts.append(start)
        states.append(per_window[start])
    return {"window": window, "start": np.concatenate(starts).astype(np.int32), "state": np.concatenate(states),
            **repeat_keys(batch, [len(x) for x in starts])}


def keep_rows(batch: pa.RecordBatch) -> dict:
    removed, total, kept_text = [], [], []
    for text, marks, starts in zip(*(batch.column(x).to_pylist() for x in ("text", "marks", "starts")), strict=True):
        words = split_words(text)
        repeated = np.zeros(len(words) + 1, np.int64)
        if marks or starts:
            _, first, last = edges(word_hashes(words))
            whole = np.searchsorted(first, [m["first"] for m in marks or () if m["state"] != BRANCH])
            for a, b in ((first[whole], last[whole]), (np.array(starts or [], np.int64),) * 2):
                np.add.at(repeated, a, 1)
                np.add.at(repeated, b + WINDOW, -1)
        gone = np.cumsum(repeated)[:-1] > 0
        total.append(len(words))
        removed.append(int(gone.sum()))
        kept_text.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if removed[-1] else b" ".join(words))
    return {"doc_id": batch.column("doc_id"), "n_words": total, "n_removed": removed,
            "kept_text": pa.array(kept_text, pa.binary()).cast(pa.string())}


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with what is known of their group (``key``, ``times``, ...).

    Groups of more than a thousandth of all rows are broadcast, and fewer than a thousand can
    be that large, so no task gets all rows of a frequent key.
    """
    limit = F.col("times") > rows.count() // 1000 + 1
    large = F.broadcast(groups.filter(limit))
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(groups.filter(~limit), key))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (the kept words joined by one space) for every
    row of ``docs``, without the words of any ``WINDOW``-word window that also starts elsewhere.

    NULL and empty texts have no words.  Texts under ``WINDOW`` words stay whole.  Repeated
    rows are copies of each other, so each loses its windows.  Other columns are left out.
    An empty table gives an empty result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "passages")
    # Rows are told apart by doc_id and text; rows equal in both share all marks.
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("twin"))

    def marked(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    nodes = marked(map_batches(keyed, anchor_rows, "node long, edge binary, first int, doc long, twin long", 512), "anchors")
    edge = F.xxhash64("edge")
    counts = nodes.groupBy("node").agg(F.count("*").alias("times"), (F.min(edge) < F.max(edge)).alias("branches"))
    nodes = marked(with_group(nodes, marked(counts.filter("times > 1"), "nodes"), "node"), "repeated-anchors")
    # Of equal edges the occurrence with the smallest hash lends its windows, as do copies of its row.
    place, branching = F.xxhash64("doc", "twin", "first"), nodes.filter("branches").drop("times")
    groups = marked(branching.groupBy("edge").agg(F.count("*").alias("times"), F.min(place).alias("lender")), "edges")
    state = F.when(F.col("times") == 1, BRANCH).when(place == F.col("lender"), LEND).otherwise(REPEATED)
    states = with_group(branching, groups, "edge").withColumn("state", state).unionByName(
        nodes.filter("NOT branches").withColumn("state", F.lit(REPEATED)), allowMissingColumns=True)
    states = states.groupBy("doc", "twin").agg(F.collect_set(F.struct("first", "state")).alias("marks"))
    states = marked(states, "marks")
    compared = states.filter(F.exists("marks", lambda x: x.state != REPEATED))
    texts = keyed.join(compared, ["doc", "twin"]).select("doc", "twin", "text", "marks")
    windows = marked(map_batches(texts, window_rows, "window binary, start int, state int, doc long, twin long", 512), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("all"), F.count_if(F.col("state") == BRANCH).alias("times")).filter("all > 1 AND times > 0")
    found = with_group(windows.filter(F.col("state") == BRANCH), marked(again, "repeated-windows"), "window")
    starts = marked(found.groupBy("doc", "twin").agg(F.collect_set("start").alias("starts")), "starts")
    whole = keyed.join(states, ["doc", "twin"], "left").join(starts, ["doc", "twin"], "left")
    return map_batches(whole.select("doc_id", "text", "marks", "starts"), keep_rows,
                       f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string", 512)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of ``documents``, as a digest."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
