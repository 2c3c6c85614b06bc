"""Asking price history. Unlike cleaning, these operators use every observation of a house, not only the first."""

from math import exp

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.fields import (
    LISTING_FIELDS,
    parse_asking_price,
    house_id,
    standard_rules,
)
from rooftree.functions.places import PLACE_KEY_COLUMNS, place_keys
from rooftree.functions.times import month_start, week_start
from rooftree.operators.bands import with_price_band
from rooftree.operators.joins import broadcast_if_small
from rooftree.operators.ordered import describe_integers, detect_value_changes
from rooftree.operators.regression import fit_period_levels
from rooftree.operators.rows import (
    keep_last,
    create_literal_df,
    alias_columns,
    update_where,
    with_columns_no_pushdown,
)

TIME_ORDER = ("scraped_at", "ingest_seq")


def valid_observations(raw: DataFrame) -> DataFrame:
    """Parse the raw rows and keep those with a house id and a positive price."""
    parsed = with_columns_no_pushdown(
        raw,
        {
            "house_id": house_id(F.col("links")),
            "price": parse_asking_price(F.col("price")),
        },
    )
    return parsed.select("house_id", "price", *TIME_ORDER).dropna(
        subset=["house_id", "price"]
    )


def detect_price_changes(raw: DataFrame) -> DataFrame:
    """Return every observation whose price differs from the chronologically previous one for the same house."""
    changes = detect_value_changes(
        valid_observations(raw).distinct(), ["house_id"], TIME_ORDER, "price"
    )
    old_price = F.col("previous")
    new_price = F.col("price")
    return changes.select(
        "ingest_seq",
        "house_id",
        "scraped_at",
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        (100 * (new_price - old_price) / old_price).alias("change_pct"),
    )


def latest_prices(raw: DataFrame) -> DataFrame:
    """Return one row per house with its latest price and its first-seen and last-seen timestamps."""
    scraped_at = F.col("scraped_at")
    return merge_latest_prices(
        valid_observations(raw).withColumns(
            {"first_seen_at": scraped_at, "last_seen_at": scraped_at}
        )
    )


def merge_latest_prices(df: DataFrame) -> DataFrame:
    """Merge ``latest_prices`` results into one row per house. The merge is order-independent and idempotent."""
    merged = df.groupBy("house_id").agg(
        F.max(F.struct("last_seen_at", "ingest_seq", "price")).alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    return merged.select(
        "house_id",
        "latest.price",
        "latest.ingest_seq",
        "first_seen_at",
        "latest.last_seen_at",
    )


def upsert_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a materialized ``latest_prices`` batch into the existing table. A small batch avoids a table shuffle."""
    updated_ids = broadcast_if_small(updates.select("house_id"))
    merged = merge_latest_prices(
        updates.unionByName(existing.join(updated_ids, "house_id", "left_semi"))
    )
    return merged.unionByName(existing.join(updated_ids, "house_id", "left_anti"))


def apply_latest_prices(
    properties: DataFrame, latest: DataFrame, bands: DataFrame
) -> DataFrame:
    """Update the price and band of each house whose latest price differs. Prices outside all bands are ignored."""
    updates = with_price_band(latest, bands).select(
        "house_id",
        F.col("price").alias("new_price"),
        F.col("house_type_id").alias("new_type_id"),
    )
    merged = update_where(
        properties.join(updates, "house_id", "left"),
        F.isnotnull("new_type_id") & (F.col("new_price") != F.col("price")),
        {"price": F.col("new_price"), "house_type_id": F.col("new_type_id")},
    )
    return merged.select(*properties.columns)


def with_band_and_week(raw: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the raw rows with a positive price that falls in a band, with that band and the week start (Monday)."""
    banded = with_price_band(
        with_columns_no_pushdown(raw, {"price": parse_asking_price(F.col("price"))}),
        bands,
    )
    week = week_start(F.col("scraped_at")).alias("week_start")
    return banded.dropna(subset="house_type").select(
        "ingest_seq", week, "house_type", "price"
    )


def _complete_observations(raw: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        raw, {"house_id": house_id(F.col("links")), **standard_rules()}
    )
    valid = parsed.dropna(subset=["house_id", *LISTING_FIELDS]).filter(
        F.col("price") > 0
    )
    return valid.select("house_id", "state", "city", "price", *TIME_ORDER)


def listing_durations(raw: DataFrame) -> DataFrame:
    """Aggregate days listed (first to last complete observation) and the share of price-reduced houses per place.

    Each house is attributed to the place of its last observation.
    """
    by_house = _complete_observations(raw).groupBy("house_id")
    first_and_last = by_house.agg(
        F.min(F.struct(*TIME_ORDER, "price")).alias("first"),
        F.max(F.struct(*TIME_ORDER, "price", "state", "city")).alias("last"),
    )
    days_listed = F.datediff(
        F.col("scraped_at").cast("date"), F.col("first.scraped_at").cast("date")
    )
    return (
        first_and_last.select("first", "last.*")
        .groupBy(*alias_columns(place_keys()))
        .agg(
            F.count("*").alias("houses"),
            F.avg(days_listed).alias("avg_days_listed"),
            F.max(days_listed).alias("max_days_listed"),
            (
                100 * F.count_if(F.col("price") < F.col("first.price")) / F.count("*")
            ).alias("reduced_pct"),
        )
    )


def monthly_asking_prices(raw: DataFrame) -> DataFrame:
    """Return the last complete observation with a positive price per house and month, with its place keys."""
    with_month = _complete_observations(raw).withColumn(
        "month_start", month_start(F.col("scraped_at"))
    )
    return keep_last(with_month, ["house_id", "month_start"], TIME_ORDER).withColumns(
        place_keys()
    )


def repeat_sales_index(monthly_prices: DataFrame) -> DataFrame:
    """Compute the Bailey, Muth and Nourse (1963) repeat-sales index and pair counts from ``monthly_asking_prices``.

    Each pair of successive listed months for a house observes the difference of two log index values. Observations
    are summed per pair of months, so the size of the least-squares problem depends only on the number of months.
    A month that is not connected to the first month by a chain of pairs has a null index.
    """
    # The window has one row per house and month, regardless of how often the house was observed.
    house_window = Window.partitionBy("house_id").orderBy("month_start")
    price_pairs = monthly_prices.select(
        F.lag("month_start").over(house_window).alias("start"),
        F.col("month_start").alias("end"),
        F.ln(F.col("price") / F.lag("price").over(house_window)).alias("change"),
    )
    totals = (
        price_pairs.dropna()
        .groupBy("start", "end")
        .agg(F.count("*"), F.sum("change"))
        .collect()
    )
    rows = [
        (month, None if level is None else 100 * exp(level), pairs)
        for month, level, pairs in fit_period_levels(totals)
    ]
    return create_literal_df(
        monthly_prices.sparkSession,
        rows,
        "month_start date, price_index double, pairs bigint",
    )


def monthly_trend(monthly_prices: DataFrame) -> DataFrame:
    """Aggregate ``monthly_asking_prices`` per place and month: count, mean, exact median and prior month's median."""
    place_window = Window.partitionBy(*PLACE_KEY_COLUMNS).orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(place_window), 1
    ) == F.col("month_start")
    return describe_integers(
        monthly_prices, [*PLACE_KEY_COLUMNS, "month_start"], "price"
    ).select(
        *PLACE_KEY_COLUMNS,
        "month_start",
        F.col("size").alias("houses"),
        F.col("mean").alias("avg_price"),
        F.col("median").alias("median_price"),
        F.when(is_consecutive_month, F.lag("median").over(place_window)).alias(
            "previous_median"
        ),
    )
