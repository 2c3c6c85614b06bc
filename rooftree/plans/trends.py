"""Jobs that compute distributions and time trends of prices and housing supply."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.times import month_start
from rooftree.operators import prices, sketches
from rooftree.operators.cleaning import with_house_id
from rooftree.operators.model import Model
from rooftree.sources.schemas import RAW_LISTINGS
from rooftree.sources.warehouse import Warehouse


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read_spread(RAW_LISTINGS)


def _read_listings_with_house_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_house_id(Warehouse(spark, data_dir).read(RAW_LISTINGS)).dropna(
        subset="house_id"
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List asking price changes between consecutive observations of a house. Late rows are ordered by event time."""
    return prices.detect_price_changes(_read_raw_listings(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median asking price per city and month, using each house's latest price in the month."""
    return prices.monthly_trend(
        prices.monthly_asking_prices(_read_raw_listings(spark, data_dir))
    )


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly repeat-sales index (base 100) from changes in each house's asking price.

    Unlike means and medians, the index is not affected by changes in the mix of houses on the market.
    """
    return prices.repeat_sales_index(
        prices.monthly_asking_prices(_read_raw_listings(spark, data_dir))
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators of slow sales per city: days on market and the share of houses with a net price reduction."""
    return prices.listing_durations(_read_raw_listings(spark, data_dir))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate price percentiles per state without a full sort."""
    model = Model(Warehouse(spark, data_dir).read)
    estimates = sketches.approx_quantiles(
        model.with_state(model.properties), "state", "price", percents
    )
    return estimates.withColumnRenamed("rows", "houses")


def approx_distinct_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of scraped houses."""
    listings = _read_listings_with_house_id(spark, data_dir).withColumn(
        "month_start", month_start(F.col("scraped_at"))
    )
    estimates = sketches.approx_cumulative_distinct(listings, "month_start", "house_id")
    return estimates.withColumnsRenamed(
        {"rows": "raw_rows", "in_period": "houses", "to_date": "houses_to_date"}
    )


def approx_frequent_houses(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find promoted houses (heavy hitters with at least ``share`` of the raw rows) and estimate their row counts."""
    heavy_hitters = sketches.approx_frequent_values(
        _read_listings_with_house_id(spark, data_dir), "house_id", share, tolerance
    )
    return heavy_hitters.withColumnRenamed("count", "sightings")
