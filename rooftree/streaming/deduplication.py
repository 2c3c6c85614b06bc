"""Deduplicate a stream of raw listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import to_zoned_timestamp
from rooftree.operators.cleaning import with_house_id
from rooftree.operators.rows import keep_first

NUM_SALT_BUCKETS = 256


def scrape_day() -> Column:
    """Return the date on which a row was scraped."""
    return F.col("scraped_at").cast("date")


def deduplicate_daily(raw_df: DataFrame, late_days: int) -> DataFrame:
    """Keep one row of a stream per house and ``scrape_day``.

    State for a day is evicted once the whole day is more than ``late_days`` behind the latest event time.

    Spark's streaming deduplication shuffles all rows of a key to one task without partial aggregation. To avoid skew,
    rows are first deduplicated on a salted key, so only a few per house and day reach the final deduplication.
    """
    derived_columns = {
        "scrape_day": scrape_day(),
        "_salt": F.pmod(F.hash("ingest_seq", F.spark_partition_id()), NUM_SALT_BUCKETS),
        "_time": to_zoned_timestamp(scrape_day().cast("timestamp_ntz")),
    }
    return (
        with_house_id(raw_df)
        .dropna(subset="house_id")
        .withColumns(derived_columns)
        .withWatermark("_time", f"{late_days + 1} days")
        .dropDuplicates(["house_id", "_time", "_salt"])
        .dropDuplicates(["house_id", "_time"])
        .drop("_time", "_salt")
    )


def deduplicate_within_delay(
    batch_df: DataFrame, emitted_df: DataFrame, delay_days: int
) -> DataFrame:
    """Deduplicate a batch against itself and the previously emitted rows. Both inputs must have a ``house_id``.

    In arrival order, a row is emitted unless an already emitted row for the same house was scraped fewer than
    ``delay_days`` calendar days before or after it. Only the first row of a day can be emitted, so the batch is first
    reduced to one row per house and day. This bounds the sequential fold by the number of distinct days.
    """

    def add_day_unless_duplicate(emitted_days: Column, candidate: Column) -> Column:
        is_duplicate = F.exists(
            emitted_days, lambda day: F.abs(F.datediff(candidate.day, day)) < delay_days
        )
        return F.when(is_duplicate, emitted_days).otherwise(
            F.array_append(emitted_days, candidate.day)
        )

    daily_df = keep_first(
        batch_df.withColumn("day", scrape_day()), ["house_id", "day"], ["ingest_seq"]
    )
    row_struct = F.struct(*batch_df.columns).alias("row")
    candidates_df = daily_df.select(
        "house_id", F.struct("ingest_seq", "day", row_struct).alias("new")
    )
    return (
        candidates_df.unionByName(
            emitted_df.select("house_id", scrape_day().alias("old")),
            allowMissingColumns=True,
        )
        .groupBy("house_id")
        .agg(
            F.sort_array(F.collect_list("new")).alias("new"),
            F.collect_set("old").cast("array<date>").alias("old"),
        )
        .select(
            "new",
            F.array_except(
                F.aggregate("new", "old", add_day_unless_duplicate), "old"
            ).alias("admitted"),
        )
        .select(
            F.inline(
                F.filter(
                    "new", lambda candidate: F.array_contains("admitted", candidate.day)
                ).row
            )
        )
    )
