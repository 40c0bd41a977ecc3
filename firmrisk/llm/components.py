"""Connected components of a graph, using only joins and min aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.llm.corpus import stored


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an edge list with its ``root``, the smallest node in its component.

    Roots themselves are omitted. In each iteration, every node takes its smallest neighbour as its
    parent and then points to its grandparent (pointer jumping), while all other edges move to the
    parents of their endpoints. The edge count never grows, long paths halve in length, and no
    adjacency list is ever collected in one place.
    """
    edges = _canonicalize_edges(
        input_edges, *map(F.col, input_edges.columns), moved=F.lit(True)
    )
    while not edges.filter("moved").isEmpty():
        parents = stored(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        joined_df = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        edges = _canonicalize_edges(
            joined_df,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "other"),
            moved=~is_parent_edge | F.isnotnull("above"),
        )
    return edges.select("node", F.col("other").alias("root"))


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Direct edges from the larger node to the smaller, drop self-loops, deduplicate and materialize."""
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")]
    return stored(
        edges.filter(src != dst).groupBy(endpoints).agg(F.max(moved).alias("moved")),
        "links",
    )
