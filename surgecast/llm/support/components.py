"""Connected components of a graph given as an edge list."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from surgecast.llm.support.columns import repartition_for_skew_join


def connected_components(
    edge_list: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(node, parent)`` pairs, where ``parent`` is the smallest node in the component.

    The smallest node gets no row of its own. ``edge_list`` has two integer columns, and
    ``materialize`` persists an intermediate DataFrame.

    Each iteration points every node at its smallest neighbour's smallest neighbour and rewires
    its other edges to their endpoints' new parents. This halves path lengths without increasing
    the edge count. The join on ``parent`` can be skewed, so it is set up for Spark to split it
    across tasks.
    """
    edges = materialize(_normalize_edges(edge_list))
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("own"))
        grandparents = repartition_for_skew_join(min_parents.toDF("parent", "above"))
        joined = edges.join(min_parents, "node").join(grandparents, "parent", "left")
        is_min_parent = col("own") == col("parent")
        rewired = materialize(
            joined.select(
                when(is_min_parent, col("node")).otherwise(col("own")).alias("first"),
                coalesce("above", "parent").alias("second"),
                (is_min_parent & col("above").isNull()).alias("settled"),
            )
        )
        if rewired.filter(~col("settled")).isEmpty():
            return edges
        edges = _normalize_edges(rewired.drop("settled"))


def _normalize_edges(edge_list: DataFrame) -> DataFrame:
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    return edges.filter("node != parent").distinct()
