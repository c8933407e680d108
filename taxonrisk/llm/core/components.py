"""Connected components by randomised contraction, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from taxonrisk.operators.joins import lookup_join
from taxonrisk.runtime import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` in ``edges`` (columns ``a`` and ``b``) with its component as ``group``.

    A component is labelled with one of its node ids. Each iteration merges nodes with their
    neighbours using new random ranks, so even a long chain takes only logarithmically many
    iterations. Every iteration is materialised, and no task needs all the neighbours of a node.
    """
    mappings: list[DataFrame] = []
    edges = scratch.store(edges.select("a", "b"))
    while not edges.isEmpty():
        mappings.append(scratch.store(_merge_neighbours(edges, seed=len(mappings))))
        edges = scratch.store(contract_links(edges, mappings[-1]))
    if not mappings:
        return edges.toDF("node", "group")
    groups = mappings.pop()
    for mapping in reversed(mappings):
        groups = map_nodes_to_groups(mapping, "group", groups)
    return scratch.store(groups) if mappings else groups


def map_nodes_to_groups(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its group, leaving unmatched nodes unchanged."""
    lookup = groups.select(col("node").alias(column), col("group").alias("_group"))
    mapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("_group", column)
    )
    return mapped.select(df.columns)


def contract_links(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Contract each group to a single node, dropping self-loops and duplicate edges."""
    contracted = map_nodes_to_groups(
        map_nodes_to_groups(edges, "a", groups), "b", groups
    ).filter("a != b")
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, or to that neighbour's if it ranks lower.

    The second hop collapses a star graph in one iteration, regardless of the rank of its centre.
    """

    def rank(node_column: str):
        return xxhash64(node_column, lit(seed))

    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = directed_edges.groupBy("node").agg(
        min_by("neighbour", rank("neighbour")).alias("near")
    )
    two_hops = lookup_join(min_neighbours, min_neighbours.toDF("near", "far"), "near")
    lowest_ranked = when(rank("far") < rank("near"), col("far")).otherwise(col("near"))
    return two_hops.select("node", lowest_ranked.alias("group"))
