"""Tests for the GeoJSON map export and k-means marker clustering."""

import json
from collections import defaultdict
from math import floor
from pathlib import Path
from statistics import fmean

import pytest

from rooftree.operators.geo import kmeans_clusters
from rooftree.operators.market import summarize
from rooftree.plans import maps
from rooftree.plans.maps_sql import EXPORT_MAP
from tests.compare import assert_rows_equal, run_sql
from tests.tables import create_df


def features(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def reference_kmeans(points: list[tuple], k: int, iterations: int) -> list[tuple]:
    """Cluster (latitude, longitude, price) points by location using plain Python k-means."""

    def compute_centroid(members: list[tuple]) -> tuple:
        return fmean(point[0] for point in members), fmean(
            point[1] for point in members
        )

    cells = defaultdict(list)
    for point in points:
        cells[floor(point[0]), floor(point[1])].append(point)
    centroids = [
        compute_centroid(cells[cell])
        for cell in sorted(cells, key=lambda cell: (-len(cells[cell]), cell))[:k]
    ]
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            distances = [
                (point[0] - latitude) ** 2 + (point[1] - longitude) ** 2
                for latitude, longitude in centroids
            ]
            clusters[distances.index(min(distances))].append(point)
        centroids = [
            compute_centroid(members) if members else centroid
            for centroid, members in zip(centroids, clusters)
        ]
    return [
        (
            cluster_id,
            *centroid,
            len(members),
            fmean(point[2] for point in members) if members else None,
        )
        for cluster_id, (centroid, members) in enumerate(zip(centroids, clusters), 1)
    ]


def test_markers_and_centre_are_geojson_points(spark, awkward_dir, tmp_path):
    markers = maps.export_map(spark, awkward_dir, str(tmp_path)).collect()
    (version_dir,) = (tmp_path / "map").iterdir()
    expected = {
        row.house_id: {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [row.longitude, row.latitude]},
            "properties": {
                name: row[name]
                for name in ("house_id", "full_address", "price", "sqft")
            },
        }
        for row in markers
    }
    assert (
        expected
        and {
            feature["properties"]["house_id"]: feature
            for feature in features(version_dir / "markers")
        }
        == expected
    )
    (centre,) = features(version_dir / "centre")
    mean_coordinates = [
        fmean(row[axis] for row in markers) for axis in ("longitude", "latitude")
    ]
    assert centre["geometry"]["coordinates"] == pytest.approx(mean_coordinates)


def test_clusters_match_reference_kmeans(spark, data_dir):
    points = run_sql(
        f"SELECT latitude, longitude, price FROM ({EXPORT_MAP})", data_dir
    ).fetchall()
    assert_rows_equal(
        maps.map_marker_clusters(spark, data_dir), reference_kmeans(points, 20, 10)
    )


def test_empty_cluster_keeps_previous_centroid(spark):
    points = [(0.0, longitude, 1.0) for longitude in (0.875, 1.0, 1.875, 2.0)]
    schema = "latitude double, longitude double, price double, sqft double"
    houses_df = create_df(spark, [(*point, 1.0) for point in points], schema)
    clusters = kmeans_clusters(
        summarize(houses_df, "latitude", "longitude"), k=3, iterations=4
    ).collect()
    assert clusters[0] == (1, 0.0, 1.4375, 0, None)
    assert_rows_equal(clusters, reference_kmeans(points, 3, 4))
