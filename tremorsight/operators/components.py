"""Distributed connected components for graphs of any size."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import materialize, join_summary


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` id shared by all nodes connected through the edges (``a``, ``b``).

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours. Reseeding
    the hash each time shrinks any graph by a constant factor, so even a long chain needs only logarithmically
    many iterations, each smaller than the last (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The minimum is aggregated map-side, so a high-degree node's neighbours are never collected.
    """
    mappings = []
    for seed in itertools.count():
        edges = materialize(_normalise_edges(edges))
        if edges.isEmpty():
            break
        representatives = _find_representatives(edges, seed)
        mappings.append(representatives)
        edges = _replace_with_representatives(
            _replace_with_representatives(edges, "a", representatives),
            "b",
            representatives,
        )

    labelled_nodes = nodes.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled_nodes
    # Later mappings are smaller, so compose them first.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _replace_with_representatives(
            mappings.pop(), "leader", composed_mapping
        )
    return _replace_with_representatives(labelled_nodes, "component", composed_mapping)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best").node.alias("leader"))


def _replace_with_representatives(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmatched nodes unchanged."""
    lookup = representatives.select(
        F.col("node").alias(node_col), F.col("leader").alias("_next")
    )
    return (
        join_summary(df, lookup, [node_col], "left")
        .withColumn(node_col, F.coalesce("_next", node_col))
        .drop("_next")
    )
