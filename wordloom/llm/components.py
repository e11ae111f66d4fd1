"""Connected components: local union-find within a task, and a distributed algorithm for a whole corpus."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import checkpoint_and_release

EDGES_SCHEMA = "left bigint, right bigint"


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place. ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(left, right)``, label each ``node`` with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. Each iteration sets every node's parent to its smallest
    neighbour, shortcuts parents to grandparents, and rewires the other edges to their endpoints' parents
    (Liu and Tarjan, 2019). This needs only min aggregations that combine map-side and joins that Spark can
    split, so a large component is never collected into one task. The number of iterations is logarithmic
    in the component's length.
    """
    edges = checkpoint_and_release(
        _canonicalize_edges(input_edges.withColumn("moved", F.lit(True)))
    )
    while edges.filter("moved").count():
        parents = edges.groupBy("node").agg(F.min("target").alias("lowest"))
        target_parents = parents.select(
            F.col("node").alias("target"), F.col("lowest").alias("beyond")
        )
        is_parent_edge = F.col("target") == F.col("lowest")
        updated_edges = (
            edges.join(parents, "node")
            .join(target_parents, "target", "left")
            .select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("lowest"))
                .alias("left"),
                F.coalesce("beyond", "target").alias("right"),
                (~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"),
            )
        )
        edges = checkpoint_and_release(_canonicalize_edges(updated_edges))
    return edges.select("node", F.col("target").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("left") != F.col("right"))
        .groupBy(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("target"),
        )
        .agg(F.bool_or("moved").alias("moved"))
    )
