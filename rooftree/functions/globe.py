"""Executor-side geometry for the nearest-neighbour search. Coordinates are (latitude, longitude) rows in degrees.

Cells and bounds use 3D Cartesian coordinates, which avoids special cases at the poles and the antimeridian.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_METRES = 6_371_000

# Two distances that round to the same metre differ by less than this.
ROUNDING_TOLERANCE_METRES = 1.001

# Approximate number of (site, candidate point) pairs compared per block.
BLOCK_PAIRS = 30_000


def great_circle_metres(origin: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute row-wise haversine distances between two coordinate arrays, rounded to whole metres."""
    origin = np.radians(origin)
    other = np.radians(other)
    hav_lat, hav_lon = np.sin((other - origin) / 2).T ** 2
    haversine = hav_lat + np.cos(origin[:, 0]) * np.cos(other[:, 0]) * hav_lon
    return np.floor(
        2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(np.int64)


def _to_cartesian(coords: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords).T
    unit_vector = (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
    return EARTH_RADIUS_METRES * np.column_stack(unit_vector)


class SpatialPartitioner:
    """A k-d tree with ``depth`` levels of median splits, so that each leaf cell holds an equal share of the sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._depth = depth
        self._axes = np.zeros(2**depth, np.int8)
        self._cuts = np.full(2**depth, np.inf)
        points_by_cell = {1: _to_cartesian(sample)}
        for cell in range(1, 2**depth):
            points = points_by_cell.pop(cell)
            if len(points) > 1:
                p10, median, p90 = np.quantile(points, [0.1, 0.5, 0.9], axis=0)
                self._axes[cell] = (p90 - p10).argmax()
                self._cuts[cell] = median[self._axes[cell]]
            is_left = points[:, self._axes[cell]] < self._cuts[cell]
            points_by_cell[2 * cell], points_by_cell[2 * cell + 1] = (
                points[is_left],
                points[~is_left],
            )

    def within(
        self, coords: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted row indices, each paired with every cell within its radius. Radius 0 gives the row's own cell."""
        xyz = _to_cartesian(coords)
        rows = np.arange(len(coords))
        cells = np.ones(len(coords), np.int64)
        for _ in range(self._depth):
            offset = xyz[rows, self._axes[cells]] - self._cuts[cells]
            pair_idx, child_idx = np.nonzero(
                np.column_stack([offset < radii[rows], offset >= -radii[rows]])
            )
            rows = rows[pair_idx]
            cells = 2 * cells[pair_idx] + child_idx
        return rows, cells


def _pruning_radius(distances: np.ndarray, k: int, max_metres: float) -> np.ndarray:
    """Return, for each row of Euclidean distances, the radius beyond which no point can be among the ``k`` nearest."""
    kth_distance = (
        np.partition(distances, k - 1)[..., k - 1, None]
        if distances.shape[-1] >= k
        else np.inf
    )
    return np.minimum(kth_distance, max_metres) + ROUNDING_TOLERANCE_METRES


def find_nearest_pairs(
    sites: np.ndarray, points: np.ndarray, k: int, max_metres: float
) -> np.ndarray:
    """Find each site's ``k`` nearest points within ``max_metres``.

    The result has three rows: site index, point index and distance in metres. Pairs are sorted by site, distance and
    point. Sites are recursively bisected until each block has few enough pairs, pruning candidate points that are too
    far from every site in the block.
    """
    site_xyz = _to_cartesian(sites)
    point_xyz = _to_cartesian(points)
    pairs = [np.empty((3, 0), np.int64)]
    stack = [(np.arange(len(sites)), np.arange(len(points)))] if len(sites) else []
    while stack:
        block, candidates = stack.pop()
        block_xyz = site_xyz[block]
        low = block_xyz.min(axis=0)
        high = block_xyz.max(axis=0)
        radius = np.linalg.norm(high - low) / 2
        distances = np.linalg.norm(point_xyz[candidates] - (low + high) / 2, axis=1)
        candidates = candidates[
            distances - radius <= _pruning_radius(distances + radius, k, max_metres)
        ]
        if len(block) > 1 and len(block) * len(candidates) > BLOCK_PAIRS:
            halves = np.array_split(
                block[block_xyz[:, (high - low).argmax()].argsort()], 2
            )
            stack += [(half, candidates) for half in halves]
            continue
        distances = np.sqrt(
            sum(
                np.subtract.outer(*axis) ** 2
                for axis in zip(block_xyz.T, point_xyz[candidates].T)
            )
        )
        rows, columns = np.nonzero(
            distances <= _pruning_radius(distances, k, max_metres)
        )
        metres = great_circle_metres(sites[block[rows]], points[candidates[columns]])
        ranked = np.stack([block[rows], candidates[columns], metres])[
            :, np.lexsort((metres, rows))
        ]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        pairs.append(ranked[:, (rank < k) & (ranked[2] <= max_metres)])
    all_pairs = np.concatenate(pairs, axis=1)
    return all_pairs[:, all_pairs[0].argsort(kind="stable")]
