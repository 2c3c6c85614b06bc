"""Assign price bands, which the data model calls house types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.joins import skew_join
from rooftree.operators.rows import keep_first, create_literal_df
from rooftree.sources.schemas import HOUSE_TYPES, SCHEMAS

# Default bands for a new model: id, name, and minimum and maximum price in dollars.
STANDARD_BANDS = (
    (1, "Entry-level House", 0, 199_999),
    (2, "Mid-tier House", 200_000, 499_999),
    (3, "Upper Mid-tier House", 500_000, 999_999),
    (4, "Luxury House", 1_000_000, 4_999_999),
    (5, "Ultra-Luxury House", 5_000_000, 19_999_999),
    (6, "Super-Luxury House", 20_000_000, 99_000_000),
)

MAX_INLINE_BANDS = 64


def create_standard_bands(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the six standard bands with the house types schema."""
    return create_literal_df(spark, STANDARD_BANDS, SCHEMAS[HOUSE_TYPES])


def with_price_band(df: DataFrame, bands: DataFrame, price: str = "price") -> DataFrame:
    """Add the ``house_type_id`` and ``house_type`` of the band containing the price (inclusive), or null if none does.

    If bands overlap, the lowest id is used, so rows are never duplicated. A small band table is inlined as a CASE
    expression to avoid a join; a large one is matched with an equi-join.
    """
    valid_bands = bands.dropna(subset=["min_price", "max_price"])
    band_rows = (
        valid_bands.orderBy("house_type_id").limit(MAX_INLINE_BANDS + 1).collect()
    )
    if len(band_rows) > MAX_INLINE_BANDS:
        return _join_bands(df, valid_bands, price)
    band_id = band_name = F.when(F.lit(False), None)
    for band in band_rows:
        in_band = F.col(price).between(band.min_price, band.max_price)
        band_id = band_id.when(in_band, band.house_type_id)
        band_name = band_name.when(in_band, band.house_type)
    return df.withColumns(
        {
            "house_type_id": band_id.cast("bigint"),
            "house_type": band_name.cast("string"),
        }
    )


def _cell(price: Column) -> Column:
    """Map a price to a log-scale bin, so that even the widest band spans a bounded number of bins."""
    return F.floor(F.asinh(F.least(F.greatest(price, F.lit(-1e18)), F.lit(1e18))) * 64)


def _join_bands(df: DataFrame, bands: DataFrame, price: str) -> DataFrame:
    keyed = df.withColumn("_price", F.col(price).cast("double"))
    band_bins = bands.withColumn(
        "_cell",
        F.explode(F.sequence(_cell(F.col("min_price")), _cell(F.col("max_price")))),
    )
    matches = (
        keyed.select("_price", _cell(F.col("_price")).alias("_cell"))
        .distinct()
        .join(band_bins, "_cell")
        .filter(F.col("_price").between(F.col("min_price"), F.col("max_price")))
        .select("_price", "house_type_id", "house_type")
    )
    return skew_join(
        keyed, keep_first(matches, ["_price"], ["house_type_id"]), ["_price"], "left"
    ).drop("_price")
