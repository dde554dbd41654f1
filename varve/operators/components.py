"""Connected components using minimum-neighbour hooking and graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from varve.operators.joins import lookup_join
from varve.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes are omitted. The number of nodes with remaining edges at least halves every two
    iterations, so even a path graph converges quickly. Adjacency lists are never collected,
    because a single node may be adjacent to most of the graph.
    """
    active_edges = _deduplicate_edges(edges.toDF("node", "root"))
    labels = active_edges.limit(0)
    while not active_edges.isEmpty():
        roots = _compress_paths(
            active_edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        labels = _replace_by_root(labels, "root", roots).unionByName(roots)
        active_edges = _deduplicate_edges(
            _replace_by_root(
                _replace_by_root(active_edges, "node", roots), "root", roots
            )
        )
    return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented_edges = edges.where("node != root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    return materialize(oriented_edges.distinct())


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at the root of its tree. Each iteration halves the depth."""
    forest = materialize(forest)
    while not lookup_join(
        forest, _as_parent_lookup(forest, "root"), "root", how="left_semi"
    ).isEmpty():
        forest = materialize(_replace_by_root(forest, "root", forest))
    return forest


def _replace_by_root(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    with_parent = lookup_join(df, _as_parent_lookup(forest, column), column)
    return with_parent.withColumn(column, coalesce("_step", column)).select(df.columns)


def _as_parent_lookup(forest: DataFrame, column: str) -> DataFrame:
    return forest.select(col("node").alias(column), col("root").alias("_step"))
