"""Exact k-nearest-neighbour search over geographic points, in two passes regardless of point density.

Points with identical coordinates form a *site*. Space is partitioned into cells with roughly equal numbers of sites, so
a dense city has many small cells. Each site first searches its home cell. Only sites whose farthest neighbour is more
distant than the cell boundary then query the other cells within that radius. Distances are compared inside the tasks,
so the only pairs shuffled are the results of those cross-cell queries.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from rooftree.functions.globe import (
    ROUNDING_TOLERANCE_METRES,
    SpatialPartitioner,
    find_nearest_pairs,
)
from rooftree.operators.geo import COORDINATE_COLUMNS
from rooftree.operators.joins import find_hot_keys, skew_join
from rooftree.sources.scratch import staged, materialize_as_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells are split in half until they average at most this many sites. Affects performance only, not the result.
CROWDED_CELL_POINTS = 20_000

# Cell boundaries come from a sample of bounded size. Beyond about 650 million sites, cells grow instead of splitting.
SAMPLES_PER_CELL = 32
MAX_TREE_DEPTH = 15


def _first(rows: DataFrame, limit: int, group_cols: list, order: list) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark also applies the limit before the shuffle, avoiding skew."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .where(F.col("_place") <= limit)
        .drop("_place")
    )


def _to_coordinate_array(rows: pa.Table) -> np.ndarray:
    return np.column_stack(
        [rows[axis].to_numpy() for axis in COORDINATE_COLUMNS]
    ).astype(np.float64)


def _to_list_array(values: pa.Array, row_indices: np.ndarray, rows: int) -> pa.Array:
    """Group ``values`` into one list per row according to ``row_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(rows + 1)), values
    )


def _build_spatial_index(sites: DataFrame) -> SpatialPartitioner:
    num_sites = max(sites.count(), 1)
    depth = min(((num_sites - 1) // CROWDED_CELL_POINTS).bit_length(), MAX_TREE_DEPTH)
    sample = sites.select(*COORDINATE_COLUMNS).sample(
        min(SAMPLES_PER_CELL * 2**depth / num_sites, 1.0), seed=0
    )
    return SpatialPartitioner(_to_coordinate_array(sample.toArrow()), depth)


def _search_cell(
    queries: pa.Table, cell_sites: pa.Table, key: str, limit: int, max_metres: float
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's nearest points in the cell with distances, and the radius that could hold a better match."""
    points = cell_sites["points"].combine_chunks().flatten()
    points = points.take(
        pc.array_sort_indices(points.field(key), null_placement="at_start")
    )
    coordinates = _to_coordinate_array(
        pa.table({axis: points.field(axis) for axis in COORDINATE_COLUMNS})
    )
    query_idx, point_idx, metres = find_nearest_pairs(
        _to_coordinate_array(queries), coordinates, limit, max_metres
    )
    matches = pa.StructArray.from_arrays(
        [pa.array(metres), points.take(point_idx)], ["metres", "point"]
    )
    match_counts = np.bincount(query_idx, minlength=len(queries))
    radii = np.full(len(queries), float(max_metres))
    radii[match_counts == limit] = metres[
        match_counts.cumsum()[match_counts == limit] - 1
    ]
    return (
        _to_list_array(matches, query_idx, len(queries)),
        radii + ROUNDING_TOLERANCE_METRES,
    )


def _search_home_cells(
    sites: DataFrame, key: str, limit: int, max_metres: float
) -> DataFrame:
    """Add each site's ``cell``, its nearest points there (``found``) and the other cells to search (``to_visit``)."""
    partitioner = _build_spatial_index(sites)
    match_type = (
        StructType()
        .add("metres", LongType())
        .add("point", sites.schema["points"].dataType.elementType)
    )
    new_fields = (
        StructType()
        .add("cell", LongType())
        .add("found", ArrayType(match_type))
        .add("to_visit", ArrayType(LongType()))
    )
    schema = StructType([*sites.schema, *new_fields])
    arrow_schema = to_arrow_schema(schema)

    def assign_cell(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        coordinates = _to_coordinate_array(
            pa.table([latitude, longitude], COORDINATE_COLUMNS)
        )
        return pa.array(partitioner.within(coordinates, np.zeros(len(coordinates)))[1])

    def search(cell_sites: pa.Table) -> pa.Table:
        matches, radii = _search_cell(cell_sites, cell_sites, key, limit, max_metres)
        site_idx, cell_ids = partitioner.within(_to_coordinate_array(cell_sites), radii)
        is_other_cell = cell_ids != cell_sites["cell"][0].as_py()
        to_visit = _to_list_array(
            pa.array(cell_ids[is_other_cell]), site_idx[is_other_cell], len(cell_sites)
        )
        return pa.table(
            [*cell_sites.select(arrow_schema.names[:-2]).columns, matches, to_visit],
            schema=arrow_schema,
        )

    with_cell = sites.withColumn(
        "cell", F.arrow_udf(assign_cell, "long")(*COORDINATE_COLUMNS)
    )
    return with_cell.groupBy("cell").applyInArrow(search, schema)


def _search_adjacent_cells(
    sites: DataFrame, all_sites: DataFrame, key: str, limit: int, max_metres: float
) -> DataFrame:
    """Return each site's coordinates and nearest points (``found``) across its home cell and ``to_visit`` cells."""
    home_matches = sites.select(*COORDINATE_COLUMNS, "found")
    arrow_schema = to_arrow_schema(home_matches.schema)

    def search(queries: pa.Table, cell_sites: pa.Table) -> pa.Table:
        if not (len(queries) and len(cell_sites)):
            return arrow_schema.empty_table()
        matches, _ = _search_cell(queries, cell_sites, key, limit, max_metres)
        return pa.table(
            [*queries.select(COORDINATE_COLUMNS).columns, matches], schema=arrow_schema
        )

    queries_by_cell = sites.select(
        F.explode("to_visit").alias("visited"), *COORDINATE_COLUMNS
    ).groupBy("visited")
    adjacent_matches = queries_by_cell.cogroup(
        all_sites.select("cell", "points").groupBy("cell")
    ).applyInArrow(search, home_matches.schema)
    candidates = home_matches.unionByName(adjacent_matches).select(
        *COORDINATE_COLUMNS, F.inline("found")
    )
    nearest = _first(
        candidates, limit, list(COORDINATE_COLUMNS), ["metres", F.col("point")[key]]
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("metres", F.col("point")[key].alias("key"), "point"))
    )
    return nearest.groupBy(*COORDINATE_COLUMNS).agg(sorted_matches.point.alias("found"))


def nearest_neighbours(
    points: DataFrame, key: str, k: int, max_metres: float
) -> DataFrame:
    """Add ``neighbours``: the rows of the k nearest other points within ``max_metres``, nearest first.

    ``points`` must have a unique ``key`` and both coordinates, and should be materialized. Ties are broken by ascending
    key. Points with identical coordinates share one search, and only the first k + 1 of them are candidate neighbours.
    """
    if k < 1 or max_metres < 0:
        raise ValueError(
            "a search needs at least one neighbour and a distance that is not negative"
        )
    has_finite_coordinates = F.abs(F.col("latitude") + F.col("longitude")) < np.inf
    candidates = _first(
        points.where(has_finite_coordinates), k + 1, list(COORDINATE_COLUMNS), [key]
    )
    with staged(
        candidates.groupBy(*COORDINATE_COLUMNS).agg(
            F.collect_list(F.struct(*points.columns)).alias("points")
        )
    ) as sites:
        first_pass = materialize_as_parquet(
            _search_home_cells(sites, key, k + 1, max_metres)
        )

    # A site needs no further shuffle if its point list was not truncated and it has no other cells to search.
    is_resolved = (F.size("points") <= k) & (F.size("to_visit") == 0)
    resolved = first_pass.where(is_resolved).select(
        F.inline("points"), F.col("found.point").alias("found")
    )
    second_pass = materialize_as_parquet(
        _search_adjacent_cells(
            first_pass.where(~is_resolved), first_pass, key, k + 1, max_metres
        )
    )
    combined = resolved.unionByName(
        skew_join(
            points,
            second_pass,
            COORDINATE_COLUMNS,
            "inner",
            find_hot_keys(points, COORDINATE_COLUMNS),
        )
    )
    other_points = F.filter("found", lambda point: point[key] != F.col(key))
    return combined.select(
        *points.columns, F.slice(other_points, 1, k).alias("neighbours")
    )
