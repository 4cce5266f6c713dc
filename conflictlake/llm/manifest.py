"""A Merkle manifest of a dataset: one root names every row, and any row can prove that it belongs.

Rows are leaves of a tree for each source; the roots of these trees are the
leaves of one more tree, whose root names the dataset. Trees are stored as
aligned blocks of up to 4,096 leaves, each with its nodes in van Emde Boas
order: a subtree is cut at half its height, the upper part comes first and the
lower parts follow, each laid out likewise. Nodes that are read together thus
lie together at every scale. The roots of a tree's blocks are again leaves of
blocks, until one block is left, so no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflictlake.llm.common import in_order, text_of
from conflictlake.session import work_dir
from conflictlake.sources.tables import read_table

#: Nodes hashed together into their parent.
FAN = 16
#: Levels of a block above its leaves.
HEIGHT = 3

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its byte count, a colon and its text, ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each level from the root down, where a full subtree of so many levels keeps its nodes."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    upper, lower = addresses(top), addresses(levels - top)
    starts = sum(map(len, upper)) + np.arange(FAN**top) * sum(map(len, lower))
    return upper + [(starts[:, None] + a).ravel() for a in lower]


def _widths(leaves: int, size: int, height: int) -> list[int]:
    """Nodes on each level of a block, the root first. ``size`` counts the leaves of its whole tree."""
    widths = [leaves]
    while widths[0] > 1 or (size > FAN**height and len(widths) <= height):
        widths.insert(0, -(-widths[0] // FAN))
    return widths


def block_nodes(leaves: list[bytes], size: int, height: int = HEIGHT) -> np.ndarray:
    """All nodes of a block in their stored order, absent ones empty."""
    widths = _widths(len(leaves), size, height)
    at = addresses(len(widths))
    nodes = np.zeros(sum(map(len, at)), "S64")
    nodes[at[-1][:len(leaves)]] = leaves
    for depth in range(len(widths) - 1, 0, -1):
        for i in range(widths[depth - 1]):
            nodes[at[depth - 1][i]] = _digest(nodes[at[depth][FAN * i:min(FAN * i + FAN, widths[depth])]].tobytes())
    return nodes


def leaf_paths(nodes: np.ndarray, leaves: int, size: int, height: int, above: bytes) -> Iterator[tuple[bytes, bytes, bytes]]:
    """For each leaf of a block: the siblings before it, those after it, and its parent's path.

    A path lists, level by level, the run of siblings with a dot in place of
    the node itself, each ended by a slash; ``above`` is the block root's.
    """
    widths, paths = _widths(leaves, size, height), [above]
    at = addresses(len(widths))
    if len(widths) == 1:
        yield b"", b"", above
    for depth in range(1, len(widths)):
        below = []
        for i, path in enumerate(paths):
            run = nodes[at[depth][FAN * i:min(FAN * i + FAN, widths[depth])]].tobytes()
            sides = [(run[:j], run[j + 64:]) for j in range(0, len(run), 64)]
            if depth == len(widths) - 1:
                yield from ((before, after, path) for before, after in sides)
            else:
                below += [before + b"." + after + b"/" + path for before, after in sides]
        paths = below


def fold(node: bytes, path: bytes) -> bytes:
    """The node that a path leads to."""
    for run in path.split(b"/")[:-1]:
        node = _digest(run.replace(b".", node))
    return node


def _block(pdf: pd.DataFrame, height: int) -> pd.DataFrame:
    pdf, size = pdf.sort_values("position"), int(pdf["size"].iloc[0])
    nodes = block_nodes(pdf["digest"].str.encode("ascii").tolist(), size, height)
    return pd.DataFrame({"tree": pdf["tree"].iloc[:1].tolist(), "block": [pdf["position"].iloc[0] // FAN**height],
                         "size": [size], "leaves": [len(pdf)], "nodes": [nodes.tobytes()], "root": [nodes[0].decode()]})


def _grow(leaves: DataFrame, folder: str, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Write the blocks of all trees, lowest first; return them and each tree's (tree, root)."""
    spark, levels, width = leaves.sparkSession, [], FAN**height
    while True:
        path = f"{folder}/{len(levels)}"
        (leaves.groupBy("tree", F.floor(F.col("position") / width)).applyInPandas(
            lambda pdf: _block(pdf, height),
            "tree string, block long, size long, leaves long, nodes binary, root string").write.parquet(path))
        levels.append(spark.read.parquet(path))
        rising = levels[-1].filter(F.col("size") > width)
        if rising.isEmpty():
            break
        leaves = rising.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"),
                               F.col("root").alias("digest"))
    roots = [b.filter(F.col("size") <= width).select("tree", "root") for b in levels]
    whole = roots[0]
    for r in roots[1:]:
        whole = whole.unionByName(r)
    return levels, whole


def _child_paths(height: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for b in blocks.itertuples():
                found = leaf_paths(np.frombuffer(b.nodes, "S64"), b.leaves, b.size, height, b.path)
                runs = [before + b"." + after + b"/" + path if b.size > 1 else path
                        for before, after, path in found]
                yield pd.DataFrame({"tree": b.tree, "block": b.block * FAN**height + np.arange(len(runs)), "path": runs})
    return of_blocks


def _with_paths(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the paths of their roots; ``above`` holds each tree's own (tree, path)."""
    last = F.col("size") <= FAN**height
    tops = above.select("tree", F.lit(0).cast("long").alias("block"), F.lit(True).alias("last"), "path")
    blocks = None
    for level in reversed(levels):
        paths = tops if blocks is None else tops.unionByName(
            blocks.mapInPandas(_child_paths(height), "tree string, block long, path binary").withColumn("last", F.lit(False)))
        blocks = level.withColumn("last", last).join(paths, ["tree", "block", "last"])
    return blocks


def write_manifest(rows: DataFrame, folder: str, height: int = HEIGHT) -> None:
    """Store the manifest of ``rows`` (tree, id, digest and any more columns) in a new folder.

    ``rows`` keeps the leaves in order, ``sources`` and ``dataset`` the blocks of
    the trees. Leaves ascend by id, missing ids first, then by digest; repeated
    rows are leaves of their own. Trees ascend by name, the missing name first.
    """
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-")))
    in_order(named, "tree", F.col("id"), F.col("digest")).write.parquet(f"{folder}/rows")
    leaves = rows.sparkSession.read.parquet(f"{folder}/rows")
    _, roots = _grow(leaves.select("tree", "position", "size", "digest"), f"{folder}/sources", height)
    top = in_order(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")),
                   "tree", F.col("name"))
    top.write.parquet(f"{folder}/names")
    _grow(rows.sparkSession.read.parquet(f"{folder}/names").drop("name"), f"{folder}/dataset", height)


def _levels(spark: SparkSession, folder: str, leaves: int, height: int) -> list[DataFrame]:
    count = 1
    while leaves > FAN**height:
        leaves, count = -(-leaves // FAN**height), count + 1
    return [spark.read.parquet(f"{folder}/{i}") for i in range(count)]


def _prove(rows: pd.DataFrame, block: pd.DataFrame, claim: str, height: int) -> pd.DataFrame:
    rows, b = rows.sort_values("position"), block.iloc[0]
    nodes, size, out, parents = np.frombuffer(b["nodes"], "S64"), int(b["size"]), [], {}
    tree_path, top_path = b["path"].split(b"|")
    subroot = fold(nodes[0], tree_path)
    root = fold(subroot, top_path)
    paths = leaf_paths(nodes, len(rows), size, height, b["path"])
    for digest, claimed, (before, after, path) in zip(rows["digest"], rows[claim], paths, strict=True):
        if path not in parents:
            parents = {path: (path.replace(b"|", b""), path.translate(None, b"./|"))}
        up, siblings = parents[path]
        node = (claimed or digest).encode()
        node = _digest(before + node + after) if size > 1 else node
        out.append((sha256(before + after + siblings).hexdigest(), fold(node, up).decode()))
    proof, folded = zip(*out, strict=True)
    return pd.DataFrame({"id": rows["id"], "digest": rows["digest"], "subroot": subroot.decode(), "root": root.decode(),
                         "proof_sha256": proof, "folded_root": folded})


def check_rows(spark: SparkSession, folder: str, claim: str = "digest", height: int = HEIGHT) -> DataFrame:
    """Hold every row of a stored manifest against the dataset's root.

    ``claim`` names the column of ``rows`` with the digest a row has now, null if
    unchanged. With the stored siblings it is folded up to a root, which equals
    the dataset's only for a row that is as it was. ``proof_sha256`` names the
    siblings. Returns (id, digest, subroot, root, proof_sha256, folded_root, verified).
    """
    rows, names = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/names")
    top = _levels(spark, f"{folder}/dataset", names.count(), height)
    start = names.select("tree", F.lit("").cast("binary").alias("path")).limit(1)
    tree_paths = _with_paths(top, start, height).mapInPandas(_child_paths(height), "tree string, block long, path binary")
    above = names.join(tree_paths.select(F.col("block").alias("position"), "path"), "position").select(
        F.col("name").alias("tree"), F.concat(F.lit("|").cast("binary"), "path").alias("path"))
    largest = rows.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    blocks = _with_paths(_levels(spark, f"{folder}/sources", largest, height), above, height)
    claimed = rows.select("tree", F.floor(F.col("position") / FAN**height).alias("block"), "position",
                          F.col("id").cast("string"), "digest",
                          *([] if claim == "digest" else [claim]))
    proved = claimed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(
        lambda leaves, block: _prove(leaves, block, claim, height),
        "id string, digest string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumns({"id": F.col("id").cast(rows.schema["id"].dataType),
                               "verified": F.col("folded_root") == F.col("root")})


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's leaf and proof, a fifth of them checked with their capitals A-Z lost."""
    docs = read_table(spark, tables, "documents")
    low = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(text_of(F.col("doc_id").cast("string")).cast("binary")) % 5 == 0
    rows = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), row_digest(*map(F.col, FIELDS)).alias("digest"),
        F.when(altered, row_digest(*map(F.col, FIELDS[:-1]), low)).alias("now"))
    folder = work_dir(spark, "manifest")
    write_manifest(rows, folder)
    return check_rows(spark, folder, "now").select(
        "id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", "verified"
    ).withColumnRenamed("id", "doc_id")
