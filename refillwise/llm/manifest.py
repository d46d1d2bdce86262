"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof for each single one.

Leaves are numbered within their tree. Aligned blocks of leaves are built apart:
a builder appends each node's digest to its log as soon as the node is complete,
children before parents, so that a node's place in the log follows from the
sizes of the subtrees before it (``place``) and no index is kept. The blocks'
top nodes are the leaves of the next layer, until one node remains in every
tree. Proofs are read from the logs from the top layer down.

All digests are SHA-256 of hex digests laid end to end, as lowercase hex.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refillwise.llm.storage import stored

FAN = 3
LEVELS = 7
HEX = 64
LOG = "tree string, block long, size long, height int, leaves int, log binary"
LOG_TYPES = pa.schema({"tree": pa.string(), "block": pa.int64(), "size": pa.int64(), "height": pa.int32(), "leaves": pa.int32(), "log": pa.binary()})
PATH = "tree string, node long, top string, before array<binary>, after array<binary>"
PATH_TYPES = pa.schema({"tree": pa.string(), "node": pa.int64(), "top": pa.string(), "before": pa.list_(pa.binary()), "after": pa.list_(pa.binary())})


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value's UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while FAN**height < leaves:
        height += 1
    return height


def place(level: int, node: int, leaves: int, height: int) -> int:
    """Position in the log of a node: all nodes complete by its last leaf come before it, but for its own ancestors."""
    last = min((node + 1) * FAN**level, leaves)
    return sum(-(-last // FAN**j) for j in range(height + 1)) - 1 - (height - level)


def build_log(leaves: list[bytes], height: int) -> bytes:
    """Digests of all nodes over ``leaves`` in the order in which they are complete; the last one is the top."""
    log: list[bytes] = []
    open_runs: list[list[bytes]] = [[] for _ in range(height + 1)]
    for i, digest in enumerate(leaves, 1):
        log.append(digest)
        open_runs[0].append(digest)
        for level in range(height):
            if i % FAN ** (level + 1) and i != len(leaves):
                break
            parent = sha256(b"".join(open_runs[level])).hexdigest().encode()
            open_runs[level].clear()
            log.append(parent)
            open_runs[level + 1].append(parent)
    return b"".join(log)


def siblings(log: bytes, leaves: int, height: int) -> tuple[list[list[bytes]], list[list[bytes]]]:
    """Per level and node, the digests of its run before and after it."""
    before, after = [], []
    for level in range(height):
        nodes = -(-leaves // FAN**level)
        at = [HEX * place(level, node, leaves, height) for node in range(nodes)]
        digests = [log[a : a + HEX] for a in at]
        before.append([b"".join(digests[n - n % FAN : n]) for n in range(nodes)])
        after.append([b"".join(digests[n + 1 : n - n % FAN + FAN]) for n in range(nodes)])
    return before, after


def fold(digest: bytes, before: list[bytes], after: list[bytes]) -> bytes:
    """The top digest that follows from a leaf and its siblings on each level."""
    for left, right in zip(before, after):
        digest = sha256(left + digest + right).hexdigest().encode()
    return digest


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``node``, a leaf's number within its ``tree`` in this order, and ``size``, the leaves of the tree.

    Leaves are sorted by range, so that a large tree spreads over many tasks.
    """
    parts = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    parts = stored(parts.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), "manifest-leaves")
    runs = parts.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    # One row per tree and part of the sorted table, so the window's groups stay small.
    tree = Window.partitionBy("tree")
    runs = runs.select(
        F.col("tree").alias("_tree"), F.col("_part").alias("_of"), F.sum("_n").over(tree).alias("size"),
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_of"))
    return parts.join(runs, same).withColumn("node", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_tree", "_of", "_shift")


def append_logs(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """Build all trees over numbered leaves (tree, node, size, digest); returns the log of each layer, lowest first."""
    span = FAN**levels

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        first = table.slice(0, 1).to_pylist()[0]
        # All blocks of a tree that goes on in the next layer climb equally high.
        height = levels if first["size"] > span else height_of(len(table))
        log = build_log([d.encode() for d in table.column("digest").to_pylist()], height)
        row = {"tree": first["tree"], "block": first["block"], "size": -(-first["size"] // span), "height": height, "leaves": len(table), "log": log}
        return pa.Table.from_pylist([row], LOG_TYPES)

    layers = []
    while True:
        blocks = leaves.select("tree", "node", "size", "digest", F.expr(f"node div {span}").alias("block"))
        layers.append(stored(blocks.groupBy("tree", "block").applyInArrow(build, LOG), "manifest-log"))
        largest = layers[-1].agg(F.max("size")).first()[0]
        if largest is None or largest == 1:
            return layers
        leaves = tops(layers[-1])


def tops(layer: DataFrame) -> DataFrame:
    """The top node of each block as a leaf of the next layer."""
    return layer.select("tree", F.col("block").alias("node"), "size", F.expr(f"cast(right(log, {HEX}) as string)").alias("digest"))


def _paths_of(log: dict) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """For each leaf of a block, its siblings from the leaf's level to the root."""
    before, after = siblings(log["log"], log["leaves"], log["height"])
    for node in range(log["leaves"]):
        steps = [(level, node // FAN**level) for level in range(log["height"])]
        yield [before[i][n] for i, n in steps] + log["before"], [after[i][n] for i, n in steps] + log["after"]


def _with_paths(layer: DataFrame, paths: DataFrame) -> DataFrame:
    """Each block's log with the path from the block's top to the root."""
    paths = paths.withColumnsRenamed({"tree": "_tree", "node": "_node"})
    return layer.join(paths, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_node"))).drop("_tree", "_node")


def paths_down(layers: list[DataFrame], paths: DataFrame, levels: int = LEVELS) -> DataFrame:
    """From the paths of the trees' tops, those of the leaves of the lowest of these layers."""
    span = FAN**levels

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for log in batch.to_pylist():
                rows = [
                    {"tree": log["tree"], "node": log["block"] * span + i, "top": log["top"], "before": before, "after": after}
                    for i, (before, after) in enumerate(_paths_of(log))
                ]
                yield pa.RecordBatch.from_pylist(rows, PATH_TYPES)

    for layer in reversed(layers):
        paths = _with_paths(layer, paths).mapInArrow(extend, PATH)
    return paths


def prove(rows: DataFrame, tree: str, order: list[str], levels: int = LEVELS) -> DataFrame:
    """Build the manifest of all rows and check each row's present digest against it.

    ``rows`` has ``digest``, which enters the manifest, and ``present``, a digest
    taken later. Each value of the column ``tree`` (null is one too) has a tree of
    its own, whose leaves follow ``order``; the trees' tops, in order of that
    column, are the leaves of a last tree. Equal rows are separate leaves. An
    empty table has no root and gives no rows. Adds to each row: subroot, root,
    proof_sha256 (digest of all siblings up to the root) and folded_root, the
    root that follows from ``present`` and these siblings. Earlier columns of
    these four names are replaced; all others are kept.
    """
    span = FAN**levels
    rows = rows.drop("subroot", "proof_sha256", "folded_root", "root")
    own = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    leaves = rows.select(F.col(tree).cast("string").alias("tree"), "digest", "present", own)
    leaves = numbered(leaves, [f"row.{c}" for c in order])
    layers = append_logs(leaves, levels)
    trees = stored(numbered(tops(layers[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "manifest-trees")
    forest = append_logs(trees, levels)
    root = tops(forest[-1])
    nothing = F.array().cast("array<binary>")
    from_root = root.select("tree", "node", F.lit("").alias("top"), nothing.alias("before"), nothing.alias("after"))
    of_trees = paths_down(forest, from_root, levels).join(trees.select("node", "name", "digest"), "node")
    of_tops = of_trees.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("node"), F.col("digest").alias("top"), "before", "after")
    logs = _with_paths(layers[0], paths_down(layers[1:], of_tops, levels))

    def check(leaves: pa.Table, logs: pa.Table) -> pa.Table:
        leaves, log = leaves.sort_by("node"), logs.to_pylist()[0]
        proofs, folded = [], []
        for present, (before, after) in zip(leaves.column("present").to_pylist(), _paths_of(log)):
            proofs.append(sha256(b"".join(d for step in zip(before, after) for d in step)).hexdigest())
            folded.append(fold(present.encode(), before, after).decode())
        columns = {"subroot": [log["top"]] * len(leaves), "proof_sha256": proofs, "folded_root": folded}
        for name, values in columns.items():
            leaves = leaves.append_column(name, pa.array(values, pa.string()))
        return leaves.select(schema.names)

    added = [T.StructField(c, T.StringType()) for c in ("subroot", "proof_sha256", "folded_root")]
    schema = T.StructType([leaves.schema["row"], *added])
    blocks = leaves.withColumn("block", F.expr(f"node div {span}")).groupBy("tree", "block")
    checked = blocks.cogroup(logs.groupBy("tree", "block")).applyInArrow(check, schema)
    top = root.first()
    return checked.select("row.*", *[c.name for c in added], F.lit(top and top.digest).cast("string").alias("root"))
