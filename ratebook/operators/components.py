"""Connected components for grouping transitively linked names.

The graph is reduced by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges
into the neighbor with the lowest hash. Each iteration removes a constant fraction of the nodes, for both
long chains and large stars, and requires only aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import Lookup, join_lookup
from ratebook.scratch import materialize
from ratebook.session import ROWS_PER_TASK


def label_linked_components(
    memberships: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Label each distinct string in ``node_col`` with its ``component``, connecting nodes by ``link_col`` value.

    Null links are ignored. Nodes that share a link are connected to a single anchor node rather than pairwise.
    """
    link_bounds = memberships.groupBy(link_col).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("last")
    )
    anchors = link_bounds.filter(
        F.isnotnull(link_col) & (F.col("b") != F.col("last"))
    ).drop("last")
    edges = join_lookup(memberships, anchors, [link_col]).select(
        F.col(node_col).alias("a"), "b"
    )
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    nodes = memberships.select(node_col).distinct()
    return nodes.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def connected_components(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its representative as ``component``, ignoring self-loops."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())
    if edges.count() <= ROWS_PER_TASK.of(edges.sparkSession):
        node_type = edges.schema["a"].dataType.simpleString()
        return edges.coalesce(1).mapInArrow(
            _union_find, f"node {node_type}, component {node_type}"
        )

    def hash_sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), name).alias("hash"), F.col(name).alias("node")
        )

    neighbors = edges.union(edges.select("b", "a")).groupBy("a")
    leaders = Lookup(
        neighbors.agg(
            F.least(hash_sort_key("a"), F.min(hash_sort_key("b")))["node"].alias(
                "leader"
            )
        )
    )
    half_contracted = join_lookup(edges, leaders, ["a"]).select(
        F.col("b").alias("a"), F.col("leader").alias("b")
    )
    contracted = join_lookup(half_contracted, leaders, ["a"]).select(
        F.col("leader").alias("a"), "b"
    )

    leader_components = connected_components(
        contracted, iteration + 1
    ).withColumnRenamed("node", "leader")
    labeled = join_lookup(leaders.rows, leader_components, ["leader"], "left")
    return labeled.select(
        F.col("a").alias("node"), F.coalesce("component", "leader").alias("component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find on a graph known to be small, avoiding many more contraction iterations."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if nodes := list(parents):
        node_type = batch["a"].type
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(map(find_root, nodes), node_type),
            }
        )
