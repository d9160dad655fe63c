"""Connected components by hooking and pointer jumping (after Liu and Tarjan 2019), using aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each linked ``set_id`` to its ``component_id``, the smallest id in its component. Root nodes are omitted.

    ``links`` is an edge list with two id columns. In each iteration, a node's parent is its smallest neighbour with a
    lower id. The edge to the parent is redirected to the grandparent, and any other edge to the parents of its
    endpoints, until every component is a star. The edge count never grows, path lengths halve, and no node's
    adjacency list is collected in a single task.
    """
    edges = _orient_edges(links.toDF("one", "other"))
    while True:
        parents = scratch.keep(edges.groupBy("high").agg(F.min("low").alias("parent")))
        is_parent_edge = F.col("low") == F.col("parent")
        redirected_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "next"), "low", "left")
            .select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("parent"))
                .alias("one"),
                F.coalesce("next", "low").alias("other"),
                (~is_parent_edge | F.col("next").isNotNull()).alias("moved"),
            )
        )
        distinct_edges = (
            _orient_edges(redirected_edges)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, n_redirected = scratch.keep_and_count(distinct_edges, F.col("moved"))
        if n_redirected == 0:
            return edges.select(
                F.col("high").alias("set_id"), F.col("low").alias("component_id")
            )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"high": F.greatest("one", "other"), "low": F.least("one", "other")}
    return edges.where("one != other").withColumns(endpoints).drop("one", "other")
