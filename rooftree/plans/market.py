"""Market report jobs: aggregate metrics over all houses in the reporting model.

Reports group cities by name, so same-named cities in different states are merged unless a job says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.operators import market
from rooftree.operators.market import (
    BAND_COLUMNS,
    TOP_CITIES,
    unpivot_panel,
    roll_up,
    summarize,
)
from rooftree.operators.model import Model
from rooftree.operators.rows import union_all
from rooftree.sources.scratch import checkpoint_reliably
from rooftree.sources.warehouse import Warehouse

# Houses with this many bedrooms or more are too rare to chart.
BEDROOM_LIMIT = 10


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model(Warehouse(spark, data_dir).read)


def _summarize_by_bedrooms(model: Model, limit: int) -> DataFrame:
    houses = model.with_room_counts(model.properties, "bedrooms", how="inner").filter(
        F.col("bedrooms") < limit
    )
    return roll_up(summarize(houses, "bedrooms"), "bedrooms")


def _summarize_by_city_and_band(model: Model, how: str = "inner") -> DataFrame:
    return model.with_band(
        model.with_city(summarize(model.properties, "city_id", "house_type_id"), how),
        how,
    )


def market_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean price and mean area of all houses."""
    totals = roll_up(summarize(_model(spark, data_dir).properties))
    return totals.select(F.col("listings").alias("houses"), "avg_price", "avg_sqft")


def top_cities(spark: SparkSession, data_dir: str, k: int = TOP_CITIES) -> DataFrame:
    """Return the top ``k`` cities ranked by mean house price."""
    model = _model(spark, data_dir)
    ranked_cities = market.top_cities_by_price(
        model.with_city(summarize(model.properties, "city_id")), k
    )
    return ranked_cities.select(
        "city_rank",
        "city",
        "avg_price",
        (F.col("avg_price") / 1e6).alias("avg_price_millions"),
    )


def average_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean price and in-state rank. Same-named cities in different states stay separate."""
    model = _model(spark, data_dir)
    cities = roll_up(
        model.with_city_and_its_state(summarize(model.properties, "city_id")),
        "state",
        "city",
    )
    # The window runs after aggregation, over one row per city rather than per house.
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("avg_price"), "city")
    )
    return cities.select(
        "state",
        "city",
        F.col("listings").alias("houses"),
        "avg_price",
        rank.alias("rank_in_state"),
    )


def house_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one chart slice per price band, numbered smallest first, with its house count, share, total and label."""
    model = _model(spark, data_dir)
    shares = market.band_shares(
        model.with_band(summarize(model.properties, "house_type_id"))
    )
    return shares.select(
        "house_type",
        F.row_number().over(Window.orderBy("listings", "house_type")).alias("slice_no"),
        F.col("listings").alias("houses"),
        F.col("total").alias("total_houses"),
        "share_pct",
        market.share_label(F.col("listings"), F.col("total")).alias("label"),
    )


def averages_by_bedrooms(
    spark: SparkSession, data_dir: str, limit: int = BEDROOM_LIMIT
) -> DataFrame:
    """Return mean price and mean area per bedroom count below ``limit``. A house counts once per details row."""
    averages = _summarize_by_bedrooms(_model(spark, data_dir), limit)
    return averages.select("bedrooms", "listings", "avg_price", "avg_sqft").orderBy(
        "bedrooms"
    )


def city_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count houses per city and price band, with each band's share of the city total."""
    shares = market.band_shares(
        _summarize_by_city_and_band(_model(spark, data_dir)), "city"
    )
    counts = shares.select(
        "city", "house_type", F.col("listings").alias("houses"), "share_pct"
    )
    return counts.orderBy("city", F.desc("houses"), "house_type")


def type_presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a city-by-band matrix in which every band present gets an equal share, regardless of house count."""
    city_bands = (
        _summarize_by_city_and_band(_model(spark, data_dir))
        .select("city", "house_type")
        .distinct()
    )
    return market.band_matrix(city_bands.withColumn("listings", F.lit(1))).select(
        "city", *BAND_COLUMNS.values()
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all market metrics in long format. Each excludes only the houses missing a dimension it groups by."""
    model = _model(spark, data_dir)
    summary = checkpoint_reliably(_summarize_by_city_and_band(model, "left"))
    by_bedrooms = _summarize_by_bedrooms(model, BEDROOM_LIMIT)
    return union_all(
        [
            unpivot_panel(
                market.band_shares(summary),
                {"houses": "listings", "share_pct": "share_pct"},
            ),
            unpivot_panel(
                roll_up(summary), {"avg_price": "avg_price", "avg_sqft": "avg_sqft"}
            ),
            unpivot_panel(
                market.top_cities_by_price(summary), {"top_city": "avg_price"}, "city"
            ),
            unpivot_panel(
                by_bedrooms,
                {"bedroom_price": "avg_price", "bedroom_sqft": "avg_sqft"},
                "bedrooms",
            ),
            unpivot_panel(
                roll_up(summary, "city", "house_type"),
                {"city_houses": "listings"},
                "city",
            ),
        ]
    )
