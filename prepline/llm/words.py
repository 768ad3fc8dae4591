"""Words and word windows of whole texts, computed with numpy inside tasks.

A word is a run of characters other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Odd multipliers of the polynomial hashes modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
# Words hashed in one numpy step, which bounds the temporary arrays of a very long text.
WORDS_PER_STEP = 1 << 17


def word_count(text: Column) -> Column:
    """Number of words of a text column (NULL: 0) as a JVM expression."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def split_words(text: str | None) -> list[bytes]:
    """The words as UTF-8; ``bytes.split`` cuts at exactly the six white-space bytes."""
    return (text or "").encode().split()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, starting at 1."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


BYTE_POWERS = powers(BYTE_BASE, 1 << 12)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    out = np.empty(len(words), np.uint64)
    for lo in range(0, len(words), WORDS_PER_STEP):
        part = words[lo:lo + WORDS_PER_STEP]
        joined = np.frombuffer(b" ".join(part) + b" ", np.uint8)
        ends = np.flatnonzero(joined == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        at = np.arange(len(joined)) - np.repeat(starts, ends - starts + 1)
        terms = (joined.astype(np.uint64) + np.uint64(1)) * BYTE_POWERS[at & 0xFFF]
        if len(joined) > 0xFFF:
            terms *= (at >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        out[lo:lo + len(part)] = mix(np.add.reduceat(terms, starts))
    return out


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every window of ``n`` consecutive words, by doubling."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out, covered, block, width, left = None, 0, hashes, 1, n
    while left:
        if left & 1:
            part = block[covered:] * np.uint64(pow(WORD_BASE, covered, 1 << 64))
            out = part if out is None else out[:len(part)] + part[:len(out)]
            covered += width
        left >>= 1
        if left:
            factor = np.uint64(pow(WORD_BASE, width, 1 << 64))
            block = block[:-width] + block[width:] * factor
            width *= 2
    return mix(out[:len(hashes) - n + 1])


def map_batches(df: DataFrame, columns: Callable[[pa.RecordBatch], dict], schema: str,
                rows: int | None = None) -> DataFrame:
    """Apply ``columns`` (record batch -> named arrays) to every Arrow batch of ``df``."""

    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, rows or max(1, batch.num_rows)):
                data = columns(batch.slice(lo, rows) if rows else batch)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := data[f.name], pa.Array) else pa.array(x, f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)
