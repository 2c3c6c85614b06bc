"""Streaming jobs. Each call processes the files that have arrived since the last call with the same ``out_dir``.

An interrupted job resumes from its checkpoint with exactly-once semantics. ``files_per_batch`` limits the size of a
micro-batch; by default all pending files are processed in a single one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.functions.markup import CardLayout
from rooftree.functions.places import PLACE_KEY_COLUMNS, place_keys
from rooftree.operators import audit, crawl
from rooftree.operators.cleaning import RAW_TEXT_COLUMNS
from rooftree.operators.model import Model
from rooftree.plans.backups import LISTINGS_DATABASE
from rooftree.plans.loading import prepare_target_warehouse
from rooftree.plans.security import AUDIT_FOLDER
from rooftree.sources.audit_folder import AuditFolder
from rooftree.sources.schemas import (
    ACTIVITY_LOG,
    BAND_MIX,
    COUNTED_SIGHTINGS,
    DETAILS,
    FETCH_LOG,
    FRESH_LISTINGS,
    HOUSE_TYPES,
    LATE_LISTINGS,
    LATEST_PRICES,
    MODEL_TABLES,
    NEWEST_DAYS,
    PROPERTIES,
    RAW_CARDS,
    RAW_LISTINGS,
)
from rooftree.sources.warehouse import Warehouse
from rooftree.streaming import sinks
from rooftree.streaming.deduplication import deduplicate_daily
from rooftree.streaming.runner import (
    append_available,
    process_available,
    create_stateful_session,
)

DAILY_SIGHTINGS = "daily_sightings"


def stream_crawl_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    layout: CardLayout = crawl.LISTING_CARD_LAYOUT,
) -> DataFrame:
    """Parse listing cards from incoming search pages, append them to ``raw_cards``, and return that table.

    Every successfully fetched page is included, since a failed fetch that would end its search may not have arrived
    yet.
    """
    crawl.validate_layout_fields(layout)
    fetch_stream = Warehouse(spark, data_dir).stream_spread(FETCH_LOG, files_per_batch)
    card_stream = crawl.explode_cards(crawl.parse_search_pages(fetch_stream, layout))
    return append_available(
        card_stream, Warehouse.for_output(spark, out_dir), RAW_CARDS
    ).drop("scraped_at")


def stream_daily_sightings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    late_days: int = 30,
) -> DataFrame:
    """Append one row per house and day to ``daily_sightings``, and return that table.

    Rows up to ``late_days`` behind the latest event time are accepted. State for older days is evicted.
    """
    raw_stream = Warehouse(create_stateful_session(spark), data_dir).stream(
        RAW_LISTINGS, files_per_batch
    )
    daily_stream = deduplicate_daily(raw_stream, late_days).select(
        "house_id", "scrape_day", "ingest_seq", *RAW_TEXT_COLUMNS
    )
    return append_available(
        daily_stream, Warehouse.for_output(spark, out_dir), DAILY_SIGHTINGS
    )


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    delay_days: int = 30,
    late_days: int = 30,
) -> DataFrame:
    """Deduplicate listings by house within ``delay_days``, append them to ``fresh_listings``, and return that table.

    In arrival order, a row is a duplicate only if an already emitted row for the same house was scraped fewer than
    ``delay_days`` calendar days before or after it, so deduplication is independent of batch boundaries. Rows more than
    ``late_days`` behind the latest day of earlier batches skip deduplication and are written to ``late_listings``.
    Rows without a house ID are dropped.
    """
    if delay_days < 1:
        raise ValueError("the delay must be at least one day")
    out = Warehouse.for_output(spark, out_dir)
    for table in (FRESH_LISTINGS, LATE_LISTINGS, NEWEST_DAYS):
        out.create(table)
    raw_stream = Warehouse(spark, data_dir).stream(RAW_LISTINGS, files_per_batch)
    process_available(
        raw_stream,
        out,
        FRESH_LISTINGS,
        partial(sinks.pass_fresh_listings, out, delay_days, late_days),
    )
    return out.read(FRESH_LISTINGS)


def stream_load_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert the first valid row of each new house into a copy of the model, and return the inserted houses.

    Unlike in a batch load, an invalid row does not block a later valid row for the same house, so the result is
    independent of batch boundaries. Invalid rows are quarantined in ``rejected_listings``.
    """
    warehouse = prepare_target_warehouse(spark, data_dir, out_dir, MODEL_TABLES)
    raw_stream = Warehouse(spark, data_dir).stream_spread(RAW_LISTINGS, files_per_batch)
    query_id = process_available(
        raw_stream, warehouse, "load_model", partial(sinks.load_batch, warehouse)
    )
    houses_df, details_df = (
        warehouse.read_batches(name, query_id) for name in (PROPERTIES, DETAILS)
    )
    enriched_df = (
        Model(warehouse.read)
        .with_names(houses_df)
        .join(details_df, "house_id")
        .withColumns(place_keys())
    )
    return enriched_df.select(
        "house_id",
        "price",
        "sqft",
        "street",
        *PLACE_KEY_COLUMNS,
        "house_type",
        "bedrooms",
        "bathrooms",
    )


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each house's latest asking price into ``latest_prices``, and return that table.

    After every batch the table has one row per house. A late-arriving row never overwrites a newer price.
    """
    out = Warehouse.for_output(spark, out_dir)
    out.create(LATEST_PRICES)
    raw_stream = Warehouse(spark, data_dir).stream(RAW_LISTINGS, files_per_batch)
    process_available(
        raw_stream, out, LATEST_PRICES, partial(sinks.upsert_latest_prices, out)
    )
    return out.read(LATEST_PRICES)


def stream_band_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly counts and average asking prices per price band in ``band_mix``, and return that table.

    Late rows are always counted in their event-time week, and redelivered rows are counted only once.
    """
    source = Warehouse(spark, data_dir)
    out = Warehouse.for_output(spark, out_dir)
    out.create(COUNTED_SIGHTINGS)
    out.create(BAND_MIX)
    process_batch = partial(sinks.add_to_band_mix, out, source.read(HOUSE_TYPES))
    process_available(
        source.stream(RAW_LISTINGS, files_per_batch), out, BAND_MIX, process_batch
    )
    return out.read(BAND_MIX).select(*sinks.WEEK_BAND_KEYS, "sightings", "avg_price")


def stream_capture_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    database: str = LISTINGS_DATABASE,
) -> DataFrame:
    """Write audited requests, including late arrivals, to the ``audit`` directory, and return the audit log."""
    out = Warehouse.for_output(spark, out_dir)
    audit_log = AuditFolder(spark, f"{out.root}/{AUDIT_FOLDER}")
    request_stream = audit.filter_audited_requests(
        Warehouse(spark, data_dir).stream(ACTIVITY_LOG, files_per_batch), database
    )
    process_available(
        request_stream,
        out,
        AUDIT_FOLDER,
        lambda batch_df, _: audit_log.record(batch_df),
    )
    return audit_log.read().drop("session_id", "statement_text")
