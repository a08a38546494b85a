"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with component size, and no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.llm.skew import salted_join
from feverline.session import checkpoint_to_shared_folder


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    The first two columns of ``raw_edges`` are the endpoints. Edge direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored.
    """
    edges = checkpoint_to_shared_folder(
        _orient_edges(raw_edges, *raw_edges.columns[:2])
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_shared_folder(
            _small_star(checkpoint_to_shared_folder(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along new edges within one task. ``labels`` maps each node to its smallest reachable node."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _min_neighbours(edges, "low"), ["low"], "high", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), ["high"], "low")
    member = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(joined.withColumn("member", member), "member", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("links") > 1)).count() == 0
