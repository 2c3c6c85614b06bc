"""Idempotent ``foreachBatch`` sinks for the streaming jobs. Replaying a micro-batch has no further effect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.functions.times import days, timestamp_literal
from rooftree.operators import cleaning, prices
from rooftree.operators.joins import prefilter_by_keys, filter_new_rows
from rooftree.operators.rows import keep_first, min_max_filter
from rooftree.plans.cleaning import REJECTED_LISTINGS
from rooftree.plans.loading import add_houses, add_places
from rooftree.sources.schemas import (
    BAND_MIX,
    COUNTED_SIGHTINGS,
    DETAILS,
    FRESH_LISTINGS,
    HOUSE_TYPES,
    LATE_LISTINGS,
    LATEST_PRICES,
    NEWEST_DAYS,
    PROPERTIES,
)
from rooftree.sources.scratch import staged
from rooftree.sources.warehouse import Warehouse
from rooftree.streaming.deduplication import deduplicate_within_delay, scrape_day

WEEK_BAND_KEYS = ("week_start", "house_type")


def load_batch(tables: Warehouse, raw: DataFrame, batch: str) -> None:
    """Insert the batch's new houses into the model, and quarantine the rows that fail validation."""
    flagged_df = cleaning.with_rejection_reason(
        cleaning.with_house_id(raw), is_duplicate=F.lit(False)
    )
    with staged(
        cleaning.clear_accepted_raw_texts(
            cleaning.validate_price_band(flagged_df, tables.read(HOUSE_TYPES))
        )
    ) as validated_df:
        run_concurrently(
            tables.spark,
            lambda: _insert_new_houses(tables, validated_df, batch),
            lambda: _quarantine_rejected_rows(tables, validated_df, batch),
        )


def _quarantine_rejected_rows(
    tables: Warehouse, validated_df: DataFrame, batch: str
) -> None:
    """Append rejected rows to ``rejected_listings``, deduplicating redelivered rows."""
    rejected_df = cleaning.get_rejected_rows(validated_df)
    if tables.exists(REJECTED_LISTINGS):
        existing_df = tables.read(REJECTED_LISTINGS, rejected_df.schema).filter(
            min_max_filter(rejected_df, "ingest_seq")
        )
        rejected_df = filter_new_rows(rejected_df, existing_df, ["ingest_seq"])
    tables.append(REJECTED_LISTINGS, rejected_df.distinct(), batch)


def _insert_new_houses(tables: Warehouse, validated_df: DataFrame, batch: str) -> None:
    complete_df = validated_df.filter(
        F.isnull("reason") | (F.col("reason") == "no_band")
    ).select("house_id", "ingest_seq", "typed.*", "house_type_id")
    # Add places from all complete rows, even those not inserted, so that places are independent of batch boundaries.
    add_places(tables, complete_df)
    deduped_df = keep_first(
        complete_df.dropna(subset="house_type_id"), ["house_id"], ["ingest_seq"]
    )
    # Treat houses inserted by an interrupted attempt at this batch as new, since their details may still be missing.
    with staged(
        filter_new_rows(
            deduped_df, tables.read(PROPERTIES, without_batch=batch), ["house_id"]
        )
    ) as new_houses_df:
        add_houses(tables, new_houses_df, batch)
        tables.append(DETAILS, new_houses_df, batch)


def upsert_latest_prices(out: Warehouse, raw: DataFrame, batch: str) -> None:
    """Upsert the batch into ``latest_prices`` and commit a new table version with one row per house."""
    existing_df = out.read(LATEST_PRICES)
    if not existing_df.inputFiles():
        out.replace(LATEST_PRICES, prices.latest_prices(raw))
        return
    with staged(prices.latest_prices(raw)) as updates_df:
        out.replace(LATEST_PRICES, prices.upsert_latest(existing_df, updates_df))


def pass_fresh_listings(
    out: Warehouse, delay_days: int, late_days: int, raw: DataFrame, batch: str
) -> None:
    """Append deduplicated rows to ``fresh_listings``, and rows behind the watermark to ``late_listings``.

    ``fresh_listings`` doubles as the deduplication state. Each batch reads only the days that can still match its rows.
    """
    listings_df = cleaning.with_house_id(raw).dropna(subset="house_id")
    emitted_df = out.read(FRESH_LISTINGS, without_batch=batch)
    newest_day = (
        out.read(NEWEST_DAYS, without_batch=batch).agg(F.max("newest_day")).first()[0]
    )
    if newest_day:
        watermark = timestamp_literal(newest_day) - days(late_days)
        is_late = F.col("scraped_at") < watermark
        out.append(LATE_LISTINGS, listings_df.filter(is_late), batch)
        listings_df = listings_df.filter(~is_late)
        emitted_df = emitted_df.filter(
            F.col("scraped_at") >= watermark - days(delay_days)
        )
    out.append(
        FRESH_LISTINGS,
        deduplicate_within_delay(
            listings_df,
            prefilter_by_keys(emitted_df, listings_df, ["house_id"]),
            delay_days,
        ),
        batch,
    )
    out.append(NEWEST_DAYS, raw.agg(F.max(scrape_day()).alias("newest_day")), batch)


def add_to_band_mix(
    out: Warehouse, bands: DataFrame, raw: DataFrame, batch: str
) -> None:
    """Add the batch's previously uncounted rows to the running totals in ``band_mix``.

    A row can be redelivered after any delay, so a watermark cannot bound the deduplication state. Counted rows are
    tracked in ``counted_sightings`` instead, from which each batch reads only its own ``ingest_seq`` range.
    """
    counted_df = out.read(COUNTED_SIGHTINGS)
    band_mix_df = out.read(BAND_MIX)
    uncounted_df = prices.with_band_and_week(raw, bands).distinct()
    if counted_df.inputFiles():
        if not band_mix_df.filter(F.col("last_batch") == batch).isEmpty():
            return
        uncounted_df = filter_new_rows(
            uncounted_df,
            counted_df.filter(min_max_filter(raw, "ingest_seq")),
            ["ingest_seq"],
        )
    increments_df = out.append(COUNTED_SIGHTINGS, uncounted_df, batch).select(
        *WEEK_BAND_KEYS, F.lit(1).alias("sightings"), F.col("price").alias("price_sum")
    )
    totals_df = (
        increments_df.unionByName(band_mix_df.select(*increments_df.columns))
        .groupBy(*WEEK_BAND_KEYS)
        .agg(
            F.sum("sightings").alias("sightings"), F.sum("price_sum").alias("price_sum")
        )
        .withColumns(
            {
                "avg_price": F.col("price_sum") / F.col("sightings"),
                "last_batch": F.lit(batch),
            }
        )
    )
    out.replace(BAND_MIX, totals_df)
