"""House price model: log price is linear in the house features, plus state and city effects (levels).

The model is fitted from a single aggregation over the houses. Levels are stored as tables and joined at scoring time,
so the number of locations is unbounded. A location with few houses is shrunk towards its parent level, and an unseen
location falls back to that level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.operators.joins import broadcast_if_small, skew_join
from rooftree.operators.regression import fit_fixed_effects, group_moments
from rooftree.operators.rows import create_literal_df
from rooftree.sources.scratch import checkpoint_reliably

STORED_HOUSE_FEATURES = ("log_sqft", "bedrooms", "bathrooms", "rooms_unknown")

# Number of houses or cities at which a location's own estimate and its parent level are weighted equally.
SHRINKAGE = 0.5

# Maximum distance a predicted log price may fall below the lowest city mean or above the highest.
MAX_EXTRAPOLATION = 5.0

PARAMETER_SCHEMA = "features array<string>, slopes array<double>, base double, lowest double, highest double"
LEVEL_SCHEMA = "state string, city string, level double"


def build_house_features(properties_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Build one feature row per house with a positive price and area. The price band is excluded to avoid target leakage."""
    rooms_df = details_df.groupBy("house_id").agg(
        F.avg("bedrooms").alias("bedrooms"), F.avg("bathrooms").alias("bathrooms")
    )
    houses_df = properties_df.filter((F.col("price") > 0) & (F.col("sqft") > 0)).join(
        rooms_df, "house_id", "left"
    )
    return houses_df.select("house_id", "price", *feature_columns())


def feature_columns() -> list[Column]:
    """Derive ``STORED_HOUSE_FEATURES`` and the location columns from a house's area, room counts and location ids."""
    return [
        F.ln("sqft").alias("log_sqft"),
        F.zeroifnull("bedrooms").alias("bedrooms"),
        F.zeroifnull("bathrooms").alias("bathrooms"),
        F.isnull("bedrooms").cast("double").alias("rooms_unknown"),
        F.coalesce(F.col("state_id").cast("string"), F.lit("")).alias("state"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("")).alias("city"),
    ]


def median_error(predicted: Column) -> Column:
    """Return an aggregate expression for the approximate median absolute error, as a fraction of ``price``."""
    return F.percentile_approx(F.abs(predicted - F.col("price")) / F.col("price"), 0.5)


@dataclass(frozen=True)
class PriceModel:
    """Fitted slopes and levels. Input needs the ``features`` and non-null string columns ``state`` and ``city``.

    ``base`` is None if the model was fitted on empty input. In ``levels``, state-level rows have a null city.
    """

    features: list[str]
    slopes: list[float]
    base: float | None
    lowest: float | None
    highest: float | None
    levels: DataFrame

    @classmethod
    def fit(
        cls, houses_df: DataFrame, features: Sequence[str], shrinkage: float = SHRINKAGE
    ) -> "PriceModel":
        """Fit the model. Every house must have a positive ``price``."""
        training_df = houses_df.withColumn("log_price", F.ln("price"))
        moments_df = checkpoint_reliably(
            group_moments(training_df, ["state", "city"], [*features, "log_price"])
        )
        slopes = fit_fixed_effects(moments_df, len(features)).slopes

        mean_log_price = F.get("means", len(features))
        cities_df = moments_df.withColumns(
            {
                "residual": mean_log_price
                - sum(
                    slope * F.get("means", index) for index, slope in enumerate(slopes)
                ),
                "trust": F.col("rows") / (F.col("rows") + shrinkage),
            }
        )
        residual = F.col("residual")
        weight = F.col("trust")
        base, lowest, highest = cities_df.agg(
            F.try_divide(F.sum(weight * residual), F.sum(weight)),
            F.min(mean_log_price),
            F.max(mean_log_price),
        ).first()
        deviation = residual - F.lit(base)
        state_levels_df = cities_df.groupBy("state").agg(
            (F.sum(weight * deviation) / (F.sum(weight) + shrinkage)).alias("level")
        )
        city_levels_df = skew_join(
            cities_df, state_levels_df, ["state"], "inner"
        ).select(
            "state", "city", (weight * (deviation - F.col("level"))).alias("level")
        )
        levels_df = city_levels_df.unionByName(
            state_levels_df, allowMissingColumns=True
        )
        return cls(list(features), slopes, base, lowest, highest, levels_df)

    def predict(self, houses_df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, clamped so that it stays finite and positive even for extreme feature values."""
        levels_df = broadcast_if_small(self.levels)
        state_levels_df = levels_df.filter(F.isnull("city")).select(
            "state", F.col("level").alias("_state_level")
        )
        city_levels_df = levels_df.withColumnRenamed("level", "_city_level")
        joined_df = skew_join(
            skew_join(houses_df, state_levels_df, ["state"], "left"),
            city_levels_df,
            ["state", "city"],
            "left",
        )
        log_price = (
            F.lit(self.base)
            + F.zeroifnull("_state_level")
            + F.zeroifnull("_city_level")
        )
        log_price += sum(
            slope * F.col(feature) for feature, slope in zip(self.features, self.slopes)
        )
        lower_bound = F.lit(self.lowest) - MAX_EXTRAPOLATION
        upper_bound = F.lit(self.highest) + MAX_EXTRAPOLATION
        clamped = F.least(F.greatest(log_price, lower_bound), upper_bound)
        return joined_df.withColumn("predicted_price", F.exp(clamped)).drop(
            "_state_level", "_city_level"
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.levels.sparkSession
        parameters = (self.features, self.slopes, self.base, self.lowest, self.highest)
        run_concurrently(
            spark,
            lambda: create_literal_df(
                spark, [parameters], PARAMETER_SCHEMA
            ).write.parquet(f"{path}/parameters"),
            lambda: self.levels.write.parquet(f"{path}/levels"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by ``save``."""
        parameters = (
            spark.read.schema(PARAMETER_SCHEMA).parquet(f"{path}/parameters").first()
        )
        return cls(
            *parameters, spark.read.schema(LEVEL_SCHEMA).parquet(f"{path}/levels")
        )
