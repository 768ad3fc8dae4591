"""Order-preserving packing of documents into token sequences.

Documents keep their order.  Cuts between sequences are chosen by dynamic programming over
document ends and sentence ends: the cost is the padding each sequence needs plus a penalty
for cutting inside a document.  The padding of a sequence that runs from cut i to cut j is
its capacity less the tokens between them, so the best i for each j is the minimum of
cost[i] + position[i] over a sliding window, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from prepline.llm.tokens import encoder, with_end

CAPACITY = 2048
END_ID = 1
# Cost, in padding tokens, of ending a sequence after a sentence and inside a sentence.
SENTENCE_CUT, HARD_CUT = 24, 96
# Longer sentences may also be cut every so many tokens.
SENTENCE_TOKENS = 128
DOCUMENTS_PER_STEP = 512
# Endings of the last token of a sentence.
SENTENCE_ENDS = (".", "!", "?", "。", "！", "？")


def cut_points(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts, ascending from 0, and the penalty of each.  ``ends`` are the token
    positions after each document, ``sentences`` those after each sentence."""
    soft = np.union1d(np.union1d(ends, sentences), [0])
    gaps = np.diff(soft)
    extra = np.maximum(-(-gaps // SENTENCE_TOKENS) - 1, 0)
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    hard = np.repeat(soft[:-1], extra) + steps * SENTENCE_TOKENS
    cuts = np.union1d(soft, hard)
    penalty = np.full(len(cuts), SENTENCE_CUT)
    penalty[np.searchsorted(cuts, hard)] = HARD_CUT
    penalty[np.searchsorted(cuts, ends)] = 0
    return cuts, penalty


def best_cuts(cuts: np.ndarray, penalty: np.ndarray, capacity: int = CAPACITY) -> list[int]:
    """The cheapest chain of cuts from the first to the last; the last sequence stays open
    and costs no padding."""
    place, toll = cuts.tolist(), penalty.tolist()
    came, queue, last = [0] * len(place), deque([(0, 0)]), len(place) - 1
    cost = 0
    for j in range(1, last + 1):
        here = place[j]
        while here - place[queue[0][1]] > capacity:
            queue.popleft()
        key, came[j] = queue[0]
        # key is cost[i] + place[i]; adding the padding gives the cost of a sequence i to j.
        cost = key + capacity - here + toll[j]
        key = cost + here
        if j == last:
            # Without padding the end prefers the smallest cost[i].
            came[j] = min((k - place[i], i) for k, i in queue)[1]
            break
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chain = [last]
    while chain[-1]:
        chain.append(came[chain[-1]])
    return [place[j] for j in reversed(chain)]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Pack every text, with ``end_id`` after it, into sequences of at most ``CAPACITY`` tokens.

    Returns one row per piece of a document: doc_id, start (its document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (its place in the sequence) and
    sequence_tokens.  A sequence shorter than the capacity is padded to it unless its length
    is a power of two.  NULL and empty texts give one piece with ``end_id`` alone; repeated
    rows are packed as often as they occur.  Each partition of ``docs`` is packed by itself
    in its stored order, and at most one document batch is in memory.
    """
    kind = dict(docs.dtypes)["doc_id"]
    fields = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, sequence_tokens long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_file)
        names = tokenizer.tokenizer.get_vocab(with_added_tokens=True)
        closes = np.zeros(max(names.values()) + 1, bool)
        closes[[i for x, i in names.items() if x.removesuffix("</w>").endswith(SENTENCE_ENDS)]] = True
        sequence = TaskContext.get().partitionId() << 40
        id_type = None
        # The open sequence: its ids, and per document (doc_id, ids before, ids here, all ids).
        held_ids, held = np.empty(0, np.uint32), []

        def pieces(ids, parts, cuts):
            nonlocal sequence
            rows, at, k = [], 0, 0
            for doc_id, before, here, total in parts:
                done = 0
                while done < here:
                    while at >= cuts[k + 1]:
                        k += 1
                    n = min(here - done, cuts[k + 1] - at)
                    rows.append((doc_id, before + done, n, zlib.crc32(ids[at:at + n].tobytes()), total,
                                 sequence + k, at - cuts[k], cuts[k + 1] - cuts[k]))
                    done, at = done + n, at + n
            sequence += len(cuts) - 1
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(x, pa.int64()) for x in columns[1:])],
                                              names=[x.split()[0] for x in fields.split(", ")])

        for whole in batches:
            id_type = whole.column("doc_id").type
            for lo in range(0, whole.num_rows, DOCUMENTS_PER_STEP):
                batch = whole.slice(lo, DOCUMENTS_PER_STEP)
                ids, lengths = with_end(*tokenizer.encode(batch.column("text").to_pylist()), end_id)
                parts = held + [(d, 0, n, n) for d, n in zip(batch.column("doc_id").to_pylist(), lengths.tolist(), strict=True)]
                ids = np.concatenate((held_ids, ids))
                ends = np.cumsum([x[2] for x in parts])
                cuts = best_cuts(*cut_points(ends, np.flatnonzero(closes[ids]) + 1))
                close = cuts[-2]
                held_ids, held, full = ids[close:], [], []
                for (doc_id, before, here, total), end in zip(parts, ends.tolist(), strict=True):
                    inside = min(max(close - (end - here), 0), here)
                    if inside:
                        full.append((doc_id, before, inside, total))
                    if inside < here:
                        held.append((doc_id, before + inside, here - inside, total))
                if full:
                    yield pieces(ids, full, cuts[:-1])
        if held:
            yield pieces(held_ids, held, [0, len(held_ids)])

    return docs.select("doc_id", "text").mapInArrow(run, fields)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all ``documents``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
