"""Exact Hamming-distance matching of 64-bit fingerprints using vantage-point trees.

Each tree node partitions fingerprints by their distance to a vantage point. By the triangle inequality, the distances
of two fingerprints to that point differ by at most their distance to each other. If the inner branch extends past the
split radius by the match threshold, every matching pair shares a branch and no cross-branch comparisons are needed.

Distances over 64 bits concentrate around 32, where a three-bit overlap would replicate a quarter of the fingerprints at
every level. However, a pair that differs in three bits differs in at most one bit in one of the two 32-bit halves. One
tree is therefore built per half, and its nodes may measure distance on that half alone with the smaller overlap.

The top levels of each tree are built from a sample and partition the fingerprints into overlapping shards. Each task
builds the remaining subtree for its shard and runs pairwise comparisons within the leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftree.llm.components import merge_component_labels
from rooftree.llm.workers import ship_package
from rooftree.session import get_shuffle_partitions

FULL_MASK = 2**64 - 1
HALF_MASKS = (2**32 - 1, FULL_MASK - (2**32 - 1))

LEAF_POINTS = 256
SHARD_SIZE_RANGE = (1024, 2**20)
SAMPLED_POINTS_PER_SHARD = 32
MAX_SAMPLED_POINTS = 2**21

# Candidate vantage points of each kind (member and random) per node, and the maximum sample size to evaluate them on.
VANTAGE_TRIALS = 6
TRIAL_POINTS = 2048

# Maximum fraction of a node's pairs that may remain after a split. This bounds the tree depth.
MAX_REMAINING_PAIR_RATIO = 0.95

COMPARISONS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Split:
    """A split on masked Hamming distance to ``vantage``: inner if ``<= cut + overlap``, outer if ``> cut``."""

    vantage: np.uint64
    mask: np.uint64
    cut: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return (
            points[distances <= self.cut + self.overlap],
            points[distances > self.cut],
        )


# Either a leaf (shard) id or a split with its inner and outer subtrees.
VantageTree = int | tuple[Split, "Tree", "Tree"]


def find_best_split(points: np.ndarray, half: int, max_distance: int) -> Split | None:
    """Return the candidate split that leaves the fewest pairs to compare, or ``None`` if none prunes enough."""
    rng = np.random.default_rng(len(points))
    sample = points[:: -(-len(points) // TRIAL_POINTS)]
    # Vantage points drawn from the data separate clusters; random ones split within a cluster.
    members = rng.choice(points, VANTAGE_TRIALS)
    random_points = rng.integers(FULL_MASK, size=VANTAGE_TRIALS, dtype="u8")
    candidates = np.concatenate([members, random_points])
    best_split = None
    min_pairs = MAX_REMAINING_PAIR_RATIO * len(sample) ** 2
    for mask, overlap in (
        (np.uint64(HALF_MASKS[half]), max_distance // 2),
        (np.uint64(FULL_MASK), max_distance),
    ):
        distances = np.bitwise_count((candidates[:, None] ^ sample) & mask)
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65 + overlap) for row in distances], axis=1
        )
        pair_counts = (
            cumulative_counts[:, overlap:] ** 2
            + (len(sample) - cumulative_counts[:, :65]) ** 2
        )
        best_idx, radius = np.unravel_index(pair_counts.argmin(), pair_counts.shape)
        if pair_counts[best_idx, radius] < min_pairs:
            best_split = Split(candidates[best_idx], mask, int(radius), overlap)
            min_pairs = pair_counts[best_idx, radius]
    return best_split


def build_tree(
    points: np.ndarray,
    half: int,
    max_distance: int,
    leaf_size: int,
    leaf_ids: Iterator[int],
) -> VantageTree:
    """Split recursively until a node has at most ``leaf_size`` points or no useful split, then assign it a leaf id."""
    split = (
        find_best_split(points, half, max_distance) if len(points) > leaf_size else None
    )
    if split is None:
        return next(leaf_ids)
    return split, *(
        build_tree(branch, half, max_distance, leaf_size, leaf_ids)
        for branch in split.branches(points)
    )


def route_to_leaves(
    tree: VantageTree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route points down the tree and yield the id and points of each non-empty leaf."""
    if len(points) and isinstance(tree, int):
        yield tree, points
    elif len(points):
        split, *subtrees = tree
        for subtree, branch in zip(subtrees, split.branches(points)):
            yield from route_to_leaves(subtree, branch)


def _label_leaf_components(points: np.ndarray, max_distance: int) -> np.ndarray:
    labels = np.arange(len(points))
    batch_size = max(1, COMPARISONS_PER_BATCH // len(points))
    for start in range(0, len(points), batch_size):
        is_match = (
            np.bitwise_count(points[start : start + batch_size, None] ^ points[start:])
            <= max_distance
        )
        merge_component_labels(
            labels,
            *(
                idx + start
                for idx in np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            ),
        )
    return labels


def find_shard_edges(
    points: np.ndarray, half: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of the shard's matching pairs."""
    points, edges = np.sort(points), []
    for _, leaf in route_to_leaves(
        build_tree(points, half, max_distance, LEAF_POINTS, count()), points
    ):
        roots = leaf[_label_leaf_components(leaf, max_distance)]
        edges.append(np.stack([leaf, roots])[:, leaf != roots])
    labels = np.arange(len(points))
    merge_component_labels(
        labels, *np.searchsorted(points, np.concatenate(edges, axis=1))
    )
    is_non_root = points != points[labels]
    return points[is_non_root], points[labels[is_non_root]]


def _fingerprints_to_numpy(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def assign_shards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` for each ``shard`` it is routed to in the tree of each ``half``.

    Only the sample used to build the top levels of the trees is collected to the driver: at most one in 32 fingerprints,
    capped at about ``MAX_SAMPLED_POINTS``. The sample affects shard balance but not which pairs are found.
    """
    spark = fingerprints.sparkSession
    total = max(fingerprints.count(), 1)
    ship_package(spark)
    shard_size = np.clip(total / get_shuffle_partitions(spark), *SHARD_SIZE_RANGE)
    fraction = float(
        min(SAMPLED_POINTS_PER_SHARD / shard_size, MAX_SAMPLED_POINTS / total)
    )
    sample = np.sort(
        _fingerprints_to_numpy(fingerprints.sample(fraction, seed=0).toArrow())
    )
    trees = [
        build_tree(sample, half, max_distance, SAMPLED_POINTS_PER_SHARD, count())
        for half in range(len(HALF_MASKS))
    ]
    trees_bc = spark.sparkContext.broadcast(trees)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees_bc.value):
                shard_ids, shard_points = zip(
                    *route_to_leaves(tree, _fingerprints_to_numpy(batch))
                )
                shard_column = np.repeat(shard_ids, list(map(len, shard_points)))
                columns = [
                    np.full(len(shard_column), half),
                    shard_column,
                    np.concatenate(shard_points).view(np.int64),
                ]
                yield pa.record_batch(columns, ["half", "shard", "fingerprint"])

    return fingerprints.mapInArrow(
        route_to_shards, "half long, shard long, fingerprint long"
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``fingerprint``, ``linked``) edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. It is scanned three times, so it should be materialized first.
    """

    def compute_edges(shard: pa.Table) -> pa.Table:
        endpoints = find_shard_edges(
            _fingerprints_to_numpy(shard), shard["half"][0].as_py(), max_distance
        )
        return pa.table(
            [column.view(np.int64) for column in endpoints], ["fingerprint", "linked"]
        )

    shards = assign_shards(fingerprints.select("fingerprint"), max_distance)
    return shards.groupBy("half", "shard").applyInArrow(
        compute_edges, "fingerprint long, linked long"
    )
