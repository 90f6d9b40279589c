"""Distributed connected components, implemented with the DataFrame API only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.joins import fits_broadcast, salted_join
from driftgauge.storage.workspace import stage_to_parquet


def _stage_edges(
    df: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    high = F.greatest(src, dst).alias("high")
    low = F.least(src, dst).alias("low")
    edges = df.where(src != dst).select(high, low, has_moved.alias("has_moved"))
    return stage_to_parquet(edges, "edges")


def _with_parents(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Add `high_parent` and `low_parent`. A node without a smaller neighbour is its own parent."""
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = edges
    for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
        parent_lookup = parents.toDF(endpoint, f"{endpoint}_parent")
        if use_broadcast:
            joined = joined.join(F.broadcast(parent_lookup), endpoint, "left")
        else:
            joined = salted_join(
                joined,
                parent_lookup,
                endpoint,
                [other_endpoint],
                "left",
                keys_from=edges,
            )
    return joined.withColumn("low_parent", F.coalesce("low_parent", "low"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest reachable node id.

    The smallest node of each component is omitted, as are isolated nodes.

    In each iteration, a node takes its smallest neighbour as its parent. Parent edges are then shortcut to the
    grandparent, and all other edges move to their endpoints' parents (Liu and Tarjan, 2019). The edge count
    never grows, so the broadcast size check runs only once. Path lengths halve with each iteration.
    """
    edges = _stage_edges(
        edge_list, *map(F.col, edge_list.columns), has_moved=F.lit(True)
    )
    use_broadcast = fits_broadcast(edges)
    is_parent_edge = F.col("low") == F.col("high_parent")
    new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    has_moved = ~is_parent_edge | (F.col("low_parent") != F.col("low"))
    while not edges.where("has_moved").isEmpty():
        edges = _stage_edges(
            _with_parents(edges, use_broadcast), new_src, F.col("low_parent"), has_moved
        )
    return edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    ).distinct()
