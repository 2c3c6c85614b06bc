"""Jobs for the house map. Coordinates come from a gazetteer, so every house is looked up rather than a sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators import geo
from rooftree.operators.geo import COORDINATE_COLUMNS
from rooftree.operators.model import Model
from rooftree.operators.neighbours import nearest_neighbours
from rooftree.operators.rows import keep_last
from rooftree.operators.selection import Selection
from rooftree.sources.folders import Folder
from rooftree.sources.geojson import read_points, write_points
from rooftree.sources.schemas import GAZETTEER
from rooftree.sources.scratch import resolve_output_dir, materialize_as_parquet
from rooftree.sources.warehouse import Warehouse

MARKER_SCHEMA = "house_id string, full_address string, price double, sqft double"


def _read_houses_and_gazetteer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return geo.get_houses_with_address(Model(warehouse.read)), warehouse.read(GAZETTEER)


def geocode_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every house with its full address and coordinates. Unmatched houses are kept, with null coordinates."""
    houses = geo.geocode(*_read_houses_and_gazetteer(spark, data_dir))
    return houses.select(
        "house_id",
        "street",
        "city",
        "state",
        "price",
        "sqft",
        "full_address",
        *COORDINATE_COLUMNS,
    )


def export_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one GeoJSON marker per geocoded house, plus the map's centre. Return the markers read back from the output.

    Each run publishes a new ``map/version-*`` directory containing ``markers`` and ``centre``.
    """
    houses = geo.filter_geocoded(
        geo.geocode(*_read_houses_and_gazetteer(spark, data_dir))
    )
    version_dir = (
        Folder(spark, resolve_output_dir(spark, out_dir)) / "map"
    ).next_version()
    with version_dir.publishing() as staging_dir:
        write_points(
            houses,
            f"{staging_dir}/markers",
            ["house_id", "full_address", "price", "sqft"],
        )
        centre = read_points(spark, f"{staging_dir}/markers", MARKER_SCHEMA).agg(
            F.count("*").alias("markers"),
            *(F.avg(column).alias(column) for column in COORDINATE_COLUMNS),
        )
        write_points(geo.filter_geocoded(centre), f"{staging_dir}/centre", ["markers"])
    markers = read_points(spark, f"{version_dir.path}/markers", MARKER_SCHEMA)
    return markers.select(
        "house_id", "full_address", *COORDINATE_COLUMNS, "price", "sqft"
    )


def dashboard_map(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the map markers for a dashboard selection, with the price, area and room counts shown in each popup.

    Covers the same houses as the other panels, except those that cannot be geocoded. If a house has several detail
    rows, the one with the most bedrooms, then bathrooms, is used.
    """
    warehouse = Warehouse(spark, data_dir)
    model = Model(warehouse.read)
    houses = model.selected(selection)
    markers = geo.filter_geocoded(
        geo.geocode(
            geo.get_houses_with_address(model, houses), warehouse.read(GAZETTEER)
        )
    )
    room_counts = keep_last(
        model.only_for(houses).details, ["house_id"], ["bedrooms", "bathrooms"]
    )
    return markers.join(room_counts, "house_id", "left").select(
        "house_id",
        "full_address",
        *COORDINATE_COLUMNS,
        "price",
        "sqft",
        "bedrooms",
        "bathrooms",
    )


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates of the geocoded houses, along with the total and geocoded house counts."""
    return geo.aggregate_sites(*_read_houses_and_gazetteer(spark, data_dir)).agg(
        F.zeroifnull(F.sum("listings")).alias("houses"),
        geo.geocoded_house_count().alias("located"),
        *geo.mean_coordinates(),
    )


def map_grid_cells(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 8
) -> DataFrame:
    """Aggregate the geocoded houses by grid cell, for maps with too many houses to render individually."""
    cells = geo.aggregate_by_grid_cell(
        geo.aggregate_sites(*_read_houses_and_gazetteer(spark, data_dir)),
        cells_per_degree,
    )
    house_count = F.col("listings").alias("houses")
    return cells.select(
        "cell_row",
        "cell_col",
        house_count,
        *COORDINATE_COLUMNS,
        "avg_price",
        "avg_sqft",
    )


def map_marker_clusters(
    spark: SparkSession, data_dir: str, k: int = 20, iterations: int = 10
) -> DataFrame:
    """Cluster the geocoded houses with k-means for the overview map. Return each cluster's count and mean price."""
    return geo.kmeans_clusters(
        geo.aggregate_sites(*_read_houses_and_gazetteer(spark, data_dir)), k, iterations
    )


def comparable_houses(
    spark: SparkSession, data_dir: str, k: int = 5, max_metres: float = 2000
) -> DataFrame:
    """Estimate each geocoded house's price from the median price per square foot of its k nearest neighbours.

    Only houses with a positive price and area are included. ``comparable_ids`` lists the neighbours within
    ``max_metres``, nearest first; ``comparable_price`` is null if there are none.
    """
    houses, gazetteer = _read_houses_and_gazetteer(spark, data_dir)
    geocoded_houses = geo.filter_geocoded(
        geo.geocode(
            houses.filter((F.col("price") > 0) & (F.col("sqft") > 0)), gazetteer
        )
    )
    points = materialize_as_parquet(
        geocoded_houses.select("house_id", "price", "sqft", *COORDINATE_COLUMNS)
    )
    prices_per_sqft = F.sort_array(
        F.transform("neighbours", lambda neighbour: neighbour.price / neighbour.sqft)
    )
    median_low, median_high = (
        F.get(prices_per_sqft, F.shiftright(F.size("neighbours") - offset, 1))
        for offset in (1, 0)
    )
    return nearest_neighbours(points, "house_id", k, max_metres).select(
        "house_id",
        "price",
        "sqft",
        F.col("neighbours.house_id").alias("comparable_ids"),
        (F.col("sqft") * ((median_low + median_high) / 2)).alias("comparable_price"),
    )
