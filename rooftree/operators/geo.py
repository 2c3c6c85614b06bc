"""Geocode houses by joining their addresses to a gazetteer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.places import normalise_address, full_address
from rooftree.operators.joins import find_hot_keys, skew_join
from rooftree.operators.market import rollup_measures, summarize
from rooftree.operators.model import Model
from rooftree.operators.rows import create_literal_df
from rooftree.sources.scratch import staged

COORDINATE_COLUMNS = ("latitude", "longitude")
CLUSTER_SCHEMA = (
    "cluster_no int, latitude double, longitude double, houses bigint, avg_price double"
)


def get_houses_with_address(model: Model, houses: DataFrame | None = None) -> DataFrame:
    """Return the given houses (all by default) with their city, the city's state and their ``full_address``."""
    houses = model.with_city_and_its_state(
        model.properties if houses is None else houses.drop("city", "state")
    )
    return houses.withColumn("full_address", full_address("street", "city", "state"))


def get_address_coordinates(gazetteer: DataFrame) -> DataFrame:
    """Return one coordinate pair per normalised address, from the lowest ``entry_id`` that has both coordinates."""
    complete_entries = gazetteer.filter(
        F.isnotnull("full_address") & F.isnotnull("latitude") & F.isnotnull("longitude")
    )
    return complete_entries.groupBy(
        normalise_address("full_address").alias("address_key")
    ).agg(*(F.min_by(axis, "entry_id").alias(axis) for axis in COORDINATE_COLUMNS))


def geocode(houses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add each house's coordinates, or nulls if its address is not in the gazetteer. Rows are never duplicated."""
    keyed = houses.withColumn("address_key", normalise_address("full_address"))
    hot_keys = find_hot_keys(keyed, ["address_key"])
    return skew_join(
        keyed, get_address_coordinates(gazetteer), ["address_key"], "left", hot_keys
    ).drop("address_key")


def aggregate_sites(houses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Aggregate houses by address and add coordinates. Both sides of the join have one row per join key."""
    per_address = summarize(
        houses, normalise_address("full_address").alias("address_key")
    )
    return per_address.join(get_address_coordinates(gazetteer), "address_key", "left")


def filter_geocoded(df: DataFrame) -> DataFrame:
    """Return the rows that have both coordinates."""
    return df.filter(F.isnotnull("latitude") & F.isnotnull("longitude"))


def geocoded_house_count() -> Column:
    """Return an aggregate expression that counts the geocoded houses in the output of ``aggregate_sites``."""
    return F.zeroifnull(F.sum(F.when(F.isnotnull("latitude"), F.col("listings"))))


def mean_coordinates() -> list[Column]:
    """Return aggregate expressions for the mean coordinates of ``aggregate_sites`` rows, weighted by house count."""
    return [
        F.try_divide(
            F.sum(F.col(axis) * F.col("listings")), geocoded_house_count()
        ).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]


def aggregate_by_grid_cell(sites: DataFrame, cells_per_degree: int) -> DataFrame:
    """Roll up the output of ``aggregate_sites`` into measures and mean coordinates per grid cell."""
    cell_row, cell_col = (
        F.floor(F.col(axis) * cells_per_degree) for axis in COORDINATE_COLUMNS
    )
    cells = filter_geocoded(sites).groupBy(
        cell_row.alias("cell_row"), cell_col.alias("cell_col")
    )
    return cells.agg(*mean_coordinates(), *rollup_measures())


def kmeans_clusters(sites: DataFrame, k: int, iterations: int) -> DataFrame:
    """Cluster the output of ``aggregate_sites`` with k-means (Lloyd's algorithm).

    Centroids are initialised from the k one-degree cells with the most listings, so results are deterministic. Each
    iteration is one aggregation over the staged sites, and only the k centroids are passed between iterations.
    """
    if k < 1 or iterations < 1:
        raise ValueError("clustering needs at least one cluster and one iteration")
    spark = sites.sparkSession
    with staged(filter_geocoded(sites).drop("address_key")) as staged_sites:
        densest_cells = (
            aggregate_by_grid_cell(staged_sites, 1)
            .orderBy(F.desc("listings"), "cell_row", "cell_col")
            .limit(k)
        )
        centroids = densest_cells.select(*COORDINATE_COLUMNS).collect()
        if not centroids:
            return create_literal_df(spark, [], CLUSTER_SCHEMA)
        measures = [*mean_coordinates(), *rollup_measures()]
        for _ in range(iterations):
            cluster_stats = staged_sites.groupBy(
                _nearest_cluster_id(centroids).alias("cluster_no")
            ).agg(*measures)
            cluster_rows = cluster_stats.select(
                "cluster_no", *COORDINATE_COLUMNS, "listings", "avg_price"
            ).collect()
            clusters = {
                cluster_no: (cluster_no, *centroid, 0, None)
                for cluster_no, centroid in enumerate(centroids, 1)
            }
            clusters.update((cluster.cluster_no, cluster) for cluster in cluster_rows)
            previous_centroids, centroids = centroids, [
                tuple(cluster[1:3]) for cluster in clusters.values()
            ]
            if centroids == previous_centroids:
                break
    return create_literal_df(spark, clusters.values(), CLUSTER_SCHEMA)


def _nearest_cluster_id(centroids: list[tuple[float, float]]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by the lowest index."""
    squared_distances_sql = ", ".join(
        f"pow(latitude - {lat!r}D, 2) + pow(longitude - {lon!r}D, 2)"
        for lat, lon in centroids
    )
    distances = F.expr(f"array({squared_distances_sql})")
    return F.array_position(distances, F.array_min(distances))
