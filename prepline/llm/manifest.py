"""A Merkle manifest of a dataset: one digest for all rows, and proofs for single rows.

Every row has a digest.  The rows of a group (a language, say) form a tree in key order, in
which every run of eight digests is hashed to one above, and the groups' roots form one more
tree.  A change to any row changes the root; a row's siblings on the way up prove that it
belongs to the root.

Trees are stored as aligned subtrees of up to 4096 leaves, each built and read by one task.
The roots of a tree's subtrees are the leaves of the next, smaller table of subtrees.  Inside
a subtree, digests lie in van Emde Boas order: the levels are halved, the upper half is
stored before the lower subtrees, and both are laid out likewise, so that a way from leaf to
root touches few stretches of memory whatever the size of the cache.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepline.session import run_dir

# A run has 2**RUN_BITS nodes, and a subtree that many leaves per level below its root.
RUN_BITS, SUBTREE_LEVELS = 3, 4
SUBTREE_BITS = RUN_BITS * SUBTREE_LEVELS
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of the fields' texts, each with its length in UTF-8 bytes; a
    NULL field counts as '-'."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def tree_size(levels: int) -> int:
    return ((1 << RUN_BITS * levels) - 1) // ((1 << RUN_BITS) - 1)


def addresses(depth: int, nodes: np.ndarray, levels: int) -> np.ndarray:
    """Places, in van Emde Boas order, of the ``nodes`` at ``depth`` in a tree of ``levels``."""
    base = np.zeros(len(nodes), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        base += tree_size(top) + (nodes >> RUN_BITS * depth) * tree_size(levels)
        nodes = nodes & (1 << RUN_BITS * depth) - 1
    return base


def subtree_levels(leaves: int) -> int:
    """Levels below the root of a subtree in a tree (or what is left of it) of ``leaves``."""
    return next((h for h in range(SUBTREE_LEVELS) if leaves <= 1 << RUN_BITS * h), SUBTREE_LEVELS)


def build_subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """All digests of a subtree in van Emde Boas order; places without a node are zero."""
    nodes, count = np.zeros((tree_size(height + 1), 32), np.uint8), len(leaves)
    nodes[addresses(height, np.arange(count), height + 1)] = leaves
    for depth in range(height, 0, -1):
        text = nodes[addresses(depth, np.arange(count), height + 1)].tobytes().hex().encode()
        run = 64 << RUN_BITS
        above = b"".join(hashlib.sha256(text[i:i + run]).digest() for i in range(0, len(text), run))
        count = len(above) // 32
        nodes[addresses(depth - 1, np.arange(count), height + 1)] = np.frombuffer(above, np.uint8).reshape(-1, 32)
    return nodes


def leaf_proofs(nodes: np.ndarray, count: int, height: int) -> list[list[dict]]:
    """Per leaf of a subtree, the siblings before and after it on every level, bottom up."""
    proofs = [[] for _ in range(count)]
    for level in range(height):
        here = (count - 1 >> RUN_BITS * level) + 1
        text = nodes[addresses(height - level, np.arange(here), height + 1)].tobytes().hex()
        siblings = []
        for node in range(here):
            start = node >> RUN_BITS << RUN_BITS
            siblings.append({"before": text[64 * start:64 * node], "after": text[64 * (node + 1):64 * (start + (1 << RUN_BITS))]})
        for leaf, proof in enumerate(proofs):
            proof.append(siblings[leaf >> RUN_BITS * level])
    return proofs


def subtree_table(leaves: DataFrame) -> DataFrame:
    """Subtrees of ``leaves`` (group, place, size, digest, row): one row each with its nodes
    and the rows of its leaves in order.  ``size`` is the number of leaves of the group."""
    gathered = (leaves.groupBy("group", F.shiftright("place", SUBTREE_BITS).alias("subtree"))
                .agg(F.first("size").alias("size"), F.collect_list(F.struct("place", "digest", "row")).alias("leaves")))
    row = leaves.schema["row"].dataType.simpleString()
    schema = StructType.fromDDL(f"`group` string, subtree long, size long, root binary, nodes binary, `rows` array<{row}>")
    target = to_arrow_schema(schema)

    def built(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                members = batch["leaves"][k].values
                members = members.take(pa.array(np.argsort(members.field("place").to_numpy())))
                digests = np.frombuffer(b"".join(members.field("digest").to_pylist()), np.uint8).reshape(-1, 32)
                nodes = build_subtree(digests, subtree_levels(batch["size"][k].as_py()))
                rows = pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members.field("row"))
                yield pa.RecordBatch.from_arrays(
                    [batch["group"].slice(k, 1), batch["subtree"].slice(k, 1), batch["size"].slice(k, 1),
                     pa.array([nodes[0].tobytes()]), pa.array([nodes.tobytes()]), rows.cast(target.field("rows").type)], schema=target)

    return gathered.mapInArrow(built, schema)


def grow(leaves: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The tables of subtrees over ``leaves`` (group, place, size, digest, row), lowest first,
    and the root of every group with ``tables``, the number of tables that its tree takes."""
    spark, tables, roots = leaves.sparkSession, [], None
    while True:
        subtree_table(leaves).write.parquet(f"{path}/{len(tables)}")
        table = spark.read.parquet(f"{path}/{len(tables)}")
        tables.append(table)
        done = table.filter(F.col("size") <= 1 << SUBTREE_BITS).select("group", "root", F.lit(len(tables)).alias("tables"))
        roots = done if roots is None else roots.union(done)
        # The subtrees of larger groups are the next table's leaves.
        leaves = (table.filter(F.col("size") > 1 << SUBTREE_BITS)
                  .select("group", F.col("subtree").alias("place"), F.ceil(F.col("size") / (1 << SUBTREE_BITS)).cast("long").alias("size"),
                          F.col("root").alias("digest"), F.struct("subtree").alias("row")))
        if not leaves.head(1):
            return tables, roots


def descend(tables: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(group, row, digest, subroot, proof) of every leaf.  ``roots`` has (group, tables,
    subroot, proof), where proof leads on from the group's root."""
    upper = None
    for number in range(len(tables), 0, -1):
        above = roots.filter(F.col("tables") == number).select("group", F.lit(0).cast("long").alias("subtree"), "subroot", "proof")
        if upper is not None:
            above = above.union(upper.select("group", "row.subtree", "subroot", "proof"))
        above = above.select(F.col("group").alias("of"), F.col("subtree").alias("at"), "subroot", "proof")
        table = tables[number - 1]
        joined = table.join(above, table["group"].eqNullSafe(above["of"]) & (table["subtree"] == above["at"]))
        row = table.schema["rows"].dataType.elementType.simpleString()
        schema = StructType.fromDDL(f"`group` string, `row` {row}, digest string, subroot string, proof {PROOF}")
        target = to_arrow_schema(schema)

        def proved(batches, target=target):
            for batch in batches:
                for k in range(batch.num_rows):
                    height, rows = subtree_levels(batch["size"][k].as_py()), batch["rows"][k].values
                    nodes, count = np.frombuffer(batch["nodes"][k].as_buffer(), np.uint8).reshape(-1, 32), len(rows)
                    digests = nodes[addresses(height, np.arange(count), height + 1)].tobytes().hex()
                    onward = batch["proof"][k].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch["group"][k].as_py()] * count, pa.string()), rows.cast(target.field("row").type),
                         pa.array([digests[i:i + 64] for i in range(0, len(digests), 64)], pa.string()),
                         pa.array([batch["subroot"][k].as_py()] * count, pa.string()),
                         pa.array([proof + onward for proof in leaf_proofs(nodes, count, height)], target.field("proof").type)], schema=target)

        upper = joined.select("group", "size", "nodes", "rows", "subroot", "proof").mapInArrow(proved, schema)
    return upper


def placed_leaves(rows: DataFrame, group: Column, key: Column, digest: Column, path: str) -> DataFrame:
    """(group, place, size, digest, row): every row with its place in its group's key order.

    Rows are sorted in ranges over all groups, so a large group lies in many ranges; places
    follow from the number of rows in the ranges before.
    """
    spark = rows.sparkSession
    keyed = rows.select(group.cast("string").alias("group"), key.alias("key"), F.unhex(digest).alias("digest"), F.struct("*").alias("row"))
    # Sorting in ranges looks at its input twice; digests of long texts are worked out once.
    keyed.write.parquet(f"{path}/leaves")
    keyed, order = spark.read.parquet(f"{path}/leaves"), ["group", "key", "digest"]
    (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("group", "digest", "row", F.monotonically_increasing_id().alias("at")).write.parquet(f"{path}/sorted"))
    ordered = spark.read.parquet(f"{path}/sorted")
    # The numbers that Spark gives rows count up within a range from a multiple of 2**33.
    stretch = F.shiftright("at", 33)
    ranges = ordered.groupBy(F.col("group").alias("of"), stretch.alias("stretch")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(every.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges.select("of", "stretch", (before - F.col("first")).alias("shift"), F.sum("n").over(every).alias("size")).write.parquet(f"{path}/ranges")
    ranges = spark.read.parquet(f"{path}/ranges")
    return (ordered.join(ranges, ordered["group"].eqNullSafe(ranges["of"]) & (stretch == ranges["stretch"]))
            .select("group", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row"))


def dataset_proofs(rows: DataFrame, group: Column, key: Column, digest: Column) -> DataFrame:
    """Every row (``row``, with all columns of ``rows``) with its ``leaf`` digest, the
    ``subroot`` of its group, the ``root`` of the dataset and its ``proof``.

    Groups are in code-point order, a NULL group first; in a group, rows are in key order,
    NULL first, and equal keys by digest.  Repeated rows are leaves of their own.  An empty
    table has no proofs.  Pass small columns only: they are sorted and stored with the leaves.
    """
    path = run_dir(rows.sparkSession, "manifest")
    tables, roots = grow(placed_leaves(rows, group, key, digest, path), f"{path}/groups")
    subroot = F.lower(F.hex("root"))
    # One more tree, whose leaves are the groups.
    tops = placed_leaves(roots.select("group", "tables", subroot.alias("subroot")), F.lit(None), F.col("group"), F.col("subroot"), f"{path}/top")
    top_tables, top_roots = grow(tops, f"{path}/tops")
    top_roots = top_roots.select("group", "tables", subroot.alias("subroot"), F.array().cast(PROOF).alias("proof"))
    descend(top_tables, top_roots).select("row.*", F.col("subroot").alias("root"), "proof").write.parquet(f"{path}/subroots")
    groups = rows.sparkSession.read.parquet(f"{path}/subroots")
    found = groups.select("root").head(1)
    return (descend(tables, groups.select("group", "tables", "subroot", "proof"))
            .select("row", F.col("digest").alias("leaf"), "subroot", F.lit(found[0][0] if found else None).cast("string").alias("root"), "proof"))


def verify_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Check copies of documents against the manifest of the originals.

    ``docs`` has the columns of documents and the text of each copy.  Rows: doc_id, leaf,
    subroot, root, proof_sha256 (all siblings from leaf to root), folded_root (the root that
    the copy leads to) and verified.  NULLs, repeated rows and empty tables: see
    ``dataset_proofs``.
    """
    leaf = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))
    leaves = docs.select("doc_id", "lang", leaf("text").alias("leaf"), F.unhex(leaf(copied_text)).alias("copy"))
    proofs = dataset_proofs(leaves, F.col("lang"), F.col("doc_id"), F.col("leaf"))
    folded = fold_proof(F.lower(F.hex("row.copy")), F.col("proof"))
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return (proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
