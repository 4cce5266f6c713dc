"""Connected components of an undirected graph held as an edge DataFrame.

Label propagation with hooking and shortcutting, in the manner of the
Shiloach-Vishkin algorithm: every node starts labelled with the smallest id
among itself and its neighbours. Each round, for every edge (u, v), both u and
the node u's label points at (its root) take the smaller of their label and
v's label; then every node jumps to the label of its label. Hooking roots
merges whole label trees at once and jumping halves chains, so the rounds grow
with the logarithm of the component size rather than with its diameter. Labels
only decrease and are always ids of the same component, so at the fixed point
every node holds the smallest id of its component.

Each round is two joins, one aggregate and one self-join on node ids; the
labels are checkpointed to the shared checkpoint folder every round, which
keeps the plan and lineage short and lets a lost executor's work be recomputed
from the last round only. They carry the label of the round before, so seeing
that nothing changed takes no join. Node ids may be any orderable type,
structs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflictlake.session import shared_root


def _both_directions(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    e = e.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _jump(labels: DataFrame) -> DataFrame:
    """Each node takes the smaller of its label and its label's label."""
    x, y = labels.alias("x"), labels.alias("y")
    return x.join(y, F.col("x.label") == F.col("y.id")).select(
        F.col("x.id").alias("id"), F.least(F.col("x.label"), F.col("y.label")).alias("label"),
        F.col("x.before").alias("before"))


def _spread(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Nodes and the roots they point at take the smallest label across their edges."""
    lu = labels.select(F.col("id").alias("a"), F.col("label").alias("la"))
    lv = labels.select(F.col("id").alias("b"), F.col("label").alias("lb"))
    own = F.struct(F.col("a").alias("id"), F.least("la", "lb").alias("label"), F.col("la").alias("before"))
    root = F.struct(F.col("la").alias("id"), F.col("lb").alias("label"), F.nullif("la", "la").alias("before"))
    return (edges.join(lu, "a").join(lv, "b").select(F.inline(F.array(own, root)))
            .groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before")))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(id, component) for every node: the smallest id reachable from it.

    ``edges`` has columns (src, dst); ``nodes`` (id) may add isolated nodes.
    Runs until no label changes; the number of rounds is not capped.
    """
    shared_root(edges.sparkSession)
    e = _both_directions(edges).checkpoint()
    labels = e.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")).checkpoint()
    while True:
        labels = _jump(_spread(e, labels)).checkpoint()
        if labels.filter(F.col("label") != F.col("before")).isEmpty():
            break
    found = labels.select("id", F.col("label").alias("component"))
    if nodes is None:
        return found
    alone = nodes.select("id").filter(F.col("id").isNotNull()).distinct().join(found, "id", "left_anti")
    return found.unionByName(alone.select("id", F.col("id").alias("component")))


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of nodes sharing each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
