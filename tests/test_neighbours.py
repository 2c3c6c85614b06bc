"""Tests for geospatial nearest-neighbour search, checked against a brute-force all-pairs comparison."""

from math import asin, cos, floor, radians, sin, sqrt
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from rooftree.functions import globe
from rooftree.operators import neighbours
from rooftree.operators.neighbours import nearest_neighbours
from tests.compare import assert_rows_equal, assert_scalable_plan
from tests.tables import create_df


def haversine_metres(point_a: tuple, point_b: tuple) -> int:
    lat_a, lon_a, lat_b, lon_b = map(radians, (*point_a[1:], *point_b[1:]))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return floor(2 * 6_371_000 * asin(sqrt(min(haversine, 1))) + 0.5)


@pytest.mark.parametrize("crowded", [5, 1000], ids=["all grids", "one grid"])
def test_handles_dense_clusters_ties_poles_and_antimeridian(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(neighbours, "CROWDED_CELL_POINTS", crowded)
    rng, coords = Random(3), [(10.0, 20.0)] * 150 + [
        (0.0, 0.0),
        (-0.0, -0.0),
        (-50.0, 5.0),
    ]
    for stddev in (1e-5, 1e-3, 0.05):
        coords += [
            (10 + rng.gauss(0, stddev), 20 + rng.gauss(0, stddev)) for _ in range(80)
        ]
    coords += [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(20)]
    coords += [
        (rng.random() / 50, rng.choice([-1, 1]) * (180 - rng.random() / 100))
        for _ in range(20)
    ]
    points = [(str(i), *coord) for i, coord in enumerate(coords)]

    def find_nearest_ids(point: tuple) -> list[str]:
        ranked = sorted(
            (haversine_metres(point, other), other[0])
            for other in points
            if other is not point
        )
        return [point_id for distance, point_id in ranked[:3] if distance <= 900]

    result_df = nearest_neighbours(
        create_df(spark, points, "id string, latitude double, longitude double"),
        "id",
        3,
        900,
    )
    assert_scalable_plan(result_df)
    assert_rows_equal(
        result_df.selectExpr("id", "neighbours.id AS ids"),
        [(point[0], find_nearest_ids(point)) for point in points],
    )


def test_denser_points_need_no_extra_passes(spark, monkeypatch):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_paths.append(path)
        original_write(writer, path)

    def count_writes(step: float) -> int:
        written_paths.clear()
        points = [(str(i), 10 + i // 20 * step, 20 + i % 20 * step) for i in range(400)]
        nearest_neighbours(
            create_df(spark, points, "id string, latitude double, longitude double"),
            "id",
            5,
            2000,
        )
        return len(written_paths)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    assert count_writes(step=2e-4) == count_writes(step=1e-2)


@pytest.mark.parametrize(
    "count, max_metres", [(6, 2000), (1, 0), (4, 2.5), (1000, 150), (3, 3e7)]
)
def test_splitting_query_points_into_blocks_preserves_neighbours(
    monkeypatch, count, max_metres
):
    monkeypatch.setattr(globe, "BLOCK_PAIRS", 100)
    rng = Random(5)
    stddevs = [1e-5, 1e-3, 0.05, 15] * 60
    points = [
        (i, rng.gauss(10, stddev), rng.gauss(20, stddev))
        for i, stddev in enumerate(stddevs)
    ]
    expected = [
        [query_point[0], neighbour_id, distance]
        for query_point in points
        for distance, neighbour_id in sorted(
            (haversine_metres(query_point, other), other[0]) for other in points[:150]
        )[:count]
        if distance <= max_metres
    ]
    coords = np.array(points)[:, 1:]
    assert (
        globe.find_nearest_pairs(coords, coords[:150], count, max_metres).T.tolist()
        == expected
    )
