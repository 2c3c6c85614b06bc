"""Connected components of a graph with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import find_hot_keys, skew_join
from rooftree.operators.rows import explode_rows
from rooftree.sources.scratch import materialize_as_parquet


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> None:
    """Update ``labels`` (each node's minimum connected node) in place with new edges. Runs locally within a task."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    node, neighbour = F.col("node"), F.col("other")
    return edges.select(
        explode_rows(
            [{"node": node, "other": neighbour}, {"node": neighbour, "other": node}]
        )
    )


def _with_min_neighbour(edges: DataFrame, hot_keys: list[str]) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("lowest")
    )
    return skew_join(edges, min_neighbours, ["node"], "inner", hot_keys)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = _symmetrise_edges(edges)
    larger_neighbours = _with_min_neighbour(
        symmetric, find_hot_keys(symmetric, ["node"])
    ).filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    new_src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges, [])
        .select(new_src.alias("node"), F.col("lowest").alias("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. any node with a smaller neighbour has no other neighbours."""
    neighbour_bounds = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return neighbour_bounds.filter(
        (F.col("low") < F.col("node")) & (F.col("low") != F.col("high"))
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component. Roots do not get a row of their own.

    ``edges`` has two columns of node ids. Alternating large-star and small-star iterations (Kiveris et al., 2014)
    reduce each component to a star in roughly O(log n) iterations for n nodes. Iterations use only aggregations and
    joins, so no task holds a whole component or all neighbours of a high-degree node. Each iteration is materialised,
    so losing an executor recomputes at most one.
    """
    canonical_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    edges = materialize_as_parquet(
        canonical_edges.filter(F.col("node") != F.col("other")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize_as_parquet(
            _small_star(materialize_as_parquet(_large_star(edges)))
        )
    return edges.withColumnRenamed("other", "root")
