"""Read and write map markers as newline-delimited GeoJSON point features, which map tools can load or tile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_points(points: DataFrame, path: str, property_columns: Sequence[str]) -> None:
    """Write latitude/longitude rows to a new directory as point features with ``property_columns`` as properties."""
    geometry = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    features = points.select(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*property_columns).alias("properties"),
    )
    features.write.json(path)


def read_points(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read point features as rows with the columns in ``properties_schema``, followed by latitude and longitude."""
    schema = f"geometry struct<coordinates: array<double>>, properties struct<{properties_schema}>"
    return spark.read.json(path, schema=schema, mode="FAILFAST").select(
        "properties.*",
        F.get("geometry.coordinates", 1).alias("latitude"),
        F.get("geometry.coordinates", 0).alias("longitude"),
    )
