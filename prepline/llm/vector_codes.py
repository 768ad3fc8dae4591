"""Compression of vectors to short codes with learnt codebooks (product quantisation).

Components become integers, vectors are cut into equal parts, and every part is written as
the number of its nearest codebook entry.  The codebooks are learnt by rounds of assignment
and averaging over all vectors, in exact integer arithmetic, so results do not depend on how
the rows are spread.

Parts of nearby vectors are kept together: each task sorts the parts of its vectors along a
Hilbert curve and cuts them into flat blocks with a bounding box and component sums.  A round
compares boxes with entries first.  Only entries that can be nearest to something in a block
are tried on its parts, and a block that a single entry wins adds its stored sums as a whole.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.llm.words import map_batches
from prepline.session import run_dir

PARTS, ENTRIES, TURNS, SCALE = 8, 16, 6, 4096
# Parts per block, and numbers stored in one row of the table of blocks.
BLOCK, NUMBERS_PER_ROW = 32, 1 << 20


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of integer points along a Hilbert curve through their bounding box."""
    points = points[:, :62]
    n, d = points.shape
    if not n or not d:
        return np.zeros(n, np.int64)
    bits = min(16, 62 // d)
    low = points.min(0)
    x = ((points - low) << bits) // (np.ptp(points, axis=0) + 1)
    x = list(x.T)
    for k in range(bits - 1, 0, -1):
        rest = (1 << k) - 1
        for i in range(d):
            turned = (x[i] >> k & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & rest)
            x[0] = np.where(turned, x[0] ^ rest, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, d):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros(n, np.int64)
    for k in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> k & 1, (1 << k) - 1, 0)
    key = np.zeros(n, np.int64)
    for k in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flips) >> k & 1
    return key


def padded_blocks(points: np.ndarray) -> np.ndarray:
    """Points as (blocks, BLOCK, width); the last point fills the last block."""
    short = -len(points) % BLOCK
    return np.concatenate((points, np.repeat(points[-1:], short, axis=0))).reshape(-1, BLOCK, points.shape[1])


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each box: those no farther from the box's
    closest point than some entry is from its farthest one."""
    under, over = low[:, None] - book, book - high[:, None]
    closest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(-1)
    farthest = (np.maximum(-under, -over) ** 2).sum(-1)
    return closest <= farthest.min(1, keepdims=True)


def nearest_entries(blocks: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per point of each block the nearest listed entry (ties: the first) and its squared
    distance.  Blocks with equally long lists are worked on together."""
    codes, errors = np.empty(blocks.shape[:2], np.int64), np.empty(blocks.shape[:2], np.int64)
    lengths = listed.sum(1)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        entries = np.nonzero(listed[rows])[1].reshape(-1, length)
        points, tried = blocks[rows], book[entries]
        far = (tried ** 2).sum(-1)[:, None] - 2 * (points @ tried.transpose(0, 2, 1))
        best = far.argmin(-1)
        codes[rows] = np.take_along_axis(entries, best, 1)
        errors[rows] = np.take_along_axis(far, best[..., None], 2)[..., 0] + (points ** 2).sum(-1)
    return codes, errors


def unpack(values: pa.Array, dtype: str, *shape: int) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), dtype).reshape(-1, *shape).astype(np.int64) for v in values]


def block_table(vectors: DataFrame, width: int) -> DataFrame:
    """One row per run of vectors: ``rows`` (vec_id, label), and per part the place of every
    sorted point, the sorted points, and the low corner, high corner and sums of each block."""
    most = isqrt((1 << 61) // (width * PARTS))

    def blocks(batch: pa.RecordBatch) -> dict:
        lists = batch["embedding"]
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        lengths = np.diff(lists.offsets.to_numpy())
        x = np.zeros((batch.num_rows, width * PARTS))
        x[np.arange(width * PARTS) < lengths[:, None]] = flat
        x = np.clip(np.floor(x * SCALE), -most, most).astype(np.int64).reshape(-1, PARTS, width)
        order = np.stack([np.argsort(hilbert_keys(x[:, p]), kind="stable") for p in range(PARTS)])
        points = np.stack([x[order[p], p] for p in range(PARTS)])
        boxes = [padded_blocks(part) for part in points]
        starts = np.arange(0, batch.num_rows, BLOCK)
        kept = pa.StructArray.from_arrays([batch["vec_id"], batch["label"]], ["vec_id", "label"])
        return {
            "rows": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), kept),
            "places": [order.astype("<i4").tobytes()], "points": [points.astype("<i4").tobytes()],
            "low": [np.stack([b.min(1) for b in boxes]).astype("<i4").tobytes()],
            "high": [np.stack([b.max(1) for b in boxes]).astype("<i4").tobytes()],
            "sums": [np.stack([np.add.reduceat(part, starts) for part in points]).astype("<i8").tobytes()],
        }

    kinds = vectors.schema
    stored = (f"rows array<struct<vec_id:{kinds['vec_id'].dataType.simpleString()},label:{kinds['label'].dataType.simpleString()}>>, "
              "places binary, points binary, low binary, high binary, sums binary")
    return map_batches(vectors, blocks, stored, rows=max(BLOCK, NUMBERS_PER_ROW // (width * PARTS)))


def entry_sums(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part and entry the number and the component sums of the points it is nearest to."""
    _, entries, width = books.shape

    def sums(batches):
        total = np.zeros((PARTS, entries, width + 1), np.int64)
        for batch in batches:
            stored = zip(unpack(batch["points"], "<i4", width), unpack(batch["low"], "<i4", width),
                         unpack(batch["high"], "<i4", width), unpack(batch["sums"], "<i8", width))
            for row in stored:
                points, low, high, block_sums = (x.reshape(PARTS, -1, width) for x in row)
                n = points.shape[1]
                sizes = np.minimum(BLOCK, n - np.arange(0, n, BLOCK))
                for part, book in enumerate(books):
                    listed = shortlists(low[part], high[part], book)
                    whole = listed.sum(1) == 1
                    np.add.at(total[part], listed[whole].argmax(1), np.column_stack((sizes, block_sums[part]))[whole])
                    open_blocks = np.flatnonzero(~whole)
                    if len(open_blocks):
                        parts = padded_blocks(points[part])[open_blocks]
                        real = (np.arange(BLOCK) < sizes[open_blocks, None]).ravel()
                        codes = nearest_entries(parts, listed[open_blocks], book)[0].ravel()[real]
                        order = np.argsort(codes, kind="stable")
                        found, starts = np.unique(codes[order], return_index=True)
                        counted = np.column_stack((np.ones(len(order), np.int64), parts.reshape(-1, width)[real][order]))
                        total[part, found] += np.add.reduceat(counted, starts)
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    found = (table.select("points", "low", "high", "sums").mapInArrow(sums, "place long, value long")
             .groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect())
    out = np.zeros(PARTS * entries * (width + 1), object)
    for row in found:
        out[row["place"]] = int(row["value"])
    return out.reshape(PARTS, entries, width + 1)


def codes_of(table: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every stored vector."""
    width = books.shape[2]

    def encoded(batches):
        for batch in batches:
            stored = [unpack(batch[c], "<i4", width) for c in ("points", "low", "high")]
            for k, places in enumerate(unpack(batch["places"], "<i4")):
                points, low, high = (x[k].reshape(PARTS, -1, width) for x in stored)
                n = points.shape[1]
                codes, errors = np.empty((n, PARTS), np.uint8), np.zeros(n, np.int64)
                for part, (book, place) in enumerate(zip(books, places.reshape(PARTS, n))):
                    code, error = nearest_entries(padded_blocks(points[part]), shortlists(low[part], high[part], book), book)
                    codes[place, part] = code.ravel()[:n]
                    errors[place] += error.ravel()[:n]
                text = codes.tobytes().hex()
                rows = batch["rows"][k].values
                yield pa.RecordBatch.from_arrays(
                    [rows.field("vec_id"), rows.field("label"),
                     pa.array([text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string()), pa.array(errors)],
                    ["vec_id", "label", "code", "error"])

    row = table.schema["rows"].dataType.elementType
    schema = f"vec_id {row['vec_id'].dataType.simpleString()}, label {row['label'].dataType.simpleString()}, code string, error long"
    return table.select("rows", "places", "points", "low", "high").mapInArrow(encoded, schema)


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label): rows (vec_id, label, code, error), and
    the codebooks as integers by part, entry and position.

    Vectors that are NULL or hold NULL or non-finite components are left out.  Shorter vectors
    are filled with zeros to the longest one's length, and that to a multiple of the parts.
    Repeated rows count each; the first entries come from the smallest vec_ids, NULL last and
    equal ones by vector.  Fewer vectors than entries give fewer entries, and an empty table
    gives no codes and empty codebooks.  Components so large that errors could pass the range
    of a long (beyond 46,000 for 64 components) count as that limit.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "vector-codes")
    sound = vectors.select("vec_id", "embedding", "label").filter(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    length = sound.agg(F.max(F.size("embedding"))).first()[0]
    width = max(1, -(-(length or 0) // PARTS))
    block_table(sound, width).write.parquet(f"{path}/blocks")
    table = spark.read.parquet(f"{path}/blocks")
    first = sound.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()
    most = isqrt((1 << 61) // (width * PARTS))
    books = np.zeros((len(first), width * PARTS))
    for row, vector in zip(books, first):
        row[:len(vector[0])] = vector[0]
    books = np.clip(np.floor(books * SCALE), -most, most).astype(np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    for _ in range(TURNS if first else 0):
        sums = entry_sums(table, books)
        used = sums[..., 0] > 0
        books = books.copy()
        books[used] = (sums[used][:, 1:] // sums[used][:, :1]).astype(np.int64)
    return codes_of(table, books), books


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``embedding``, the vector that each code stands for."""
    entries = F.array(*[F.array(*[F.array(*[F.lit(int(x) / SCALE) for x in entry]) for entry in book]) for book in books])
    entry = lambda part: F.conv(F.substring("code", part * 2 + 1, F.lit(2)), 16, 10).cast("int")
    return codes.withColumn("embedding", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: entries[p][entry(p)])))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, the error summed over its label
    (NULL if past the range of a long), and a digest of the codebooks."""
    codes, books = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    path = run_dir(spark, "embedding-codes")
    codes.write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    # Written first, so that Spark knows this table's size when it plans the join.
    codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")).write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (codes.join(labels, codes["label"].eqNullSafe(labels["of"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
