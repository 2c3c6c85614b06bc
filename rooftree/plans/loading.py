"""Jobs that load cleaned listings into the five-table model.

Loads are insert-only and idempotent. Each table is appended to atomically, parent tables first, and new rows are always
identified against the stored data, so a rerun completes an interrupted load and adds nothing to a finished one.

The jobs operate on a copy of the model in ``out_dir``, created on the first run. Pass ``data_dir`` as ``out_dir`` to
load in place.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.functions.places import PLACE_KEY_COLUMNS, normalise_name, place_keys
from rooftree.operators import cleaning, constraints, loading, market, prices
from rooftree.operators.bands import create_standard_bands, with_price_band
from rooftree.operators.joins import filter_new_rows
from rooftree.operators.model import Model
from rooftree.operators.ordered import assign_ids
from rooftree.plans.cleaning import write_clean_tables
from rooftree.plans.crawl import crawl_search_pages, append_cards_to_raw_listings
from rooftree.sources.schemas import (
    CITIES,
    DETAILS,
    HOUSE_TYPES,
    MODEL_TABLES,
    PROPERTIES,
    RAW_CARDS,
    RAW_LISTINGS,
    STATES,
    UNBANDED_HOUSES,
)
from rooftree.sources.scratch import checkpoint_reliably, staged, staged_during
from rooftree.sources.warehouse import Warehouse

LOADED_FIELDS = (
    "house_id",
    "price",
    "street",
    "city",
    "state",
    "bedrooms",
    "bathrooms",
    "sqft",
)
DESCRIPTION_COLUMNS = (
    "price",
    "sqft",
    "street",
    *PLACE_KEY_COLUMNS,
    "house_type",
    "detail_rows",
)


def create_model(warehouse: Warehouse) -> None:
    """Create any missing model tables, and seed the price band table with the standard bands if it is empty."""
    for table_name in MODEL_TABLES:
        warehouse.create(table_name)
    if warehouse.read(HOUSE_TYPES).isEmpty():
        warehouse.append(HOUSE_TYPES, create_standard_bands(warehouse.spark))


def prepare_target_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, names: Iterable[str]
) -> Warehouse:
    """Return the target warehouse, after copying from ``data_dir`` any of the named tables that it is missing."""
    target = Warehouse.for_output(spark, out_dir)
    target.copy_absent(Warehouse(spark, data_dir), names)
    return target


def _append_with_ids(
    warehouse: Warehouse,
    table_name: str,
    new_rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
) -> DataFrame:
    existing_rows = warehouse.read(table_name)
    new_rows = checkpoint_reliably(new_rows)
    # Most loads contain no new places, in which case id assignment and the write can be skipped.
    return (
        existing_rows.limit(0)
        if new_rows.isEmpty()
        else warehouse.append(
            table_name, assign_ids(new_rows, keys, existing_rows, id_column)
        )
    )


def add_states(warehouse: Warehouse, places: DataFrame) -> DataFrame:
    """Insert the states in ``places`` that are not stored yet, and return the inserted rows."""
    return _append_with_ids(
        warehouse,
        STATES,
        loading.find_new_states(places, warehouse.read(STATES)),
        ["state_key"],
        "state_id",
    )


def add_places(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Insert the listings' new states, then their new cities, and return the inserted cities."""
    places = checkpoint_reliably(loading.distinct_places(listings))
    add_states(warehouse, places)
    new_cities = loading.find_new_cities(
        places, warehouse.read(STATES), warehouse.read(CITIES)
    )
    return _append_with_ids(warehouse, CITIES, new_cities, PLACE_KEY_COLUMNS, "city_id")


def add_houses(
    warehouse: Warehouse, new_houses: DataFrame, batch_name: str | None = None
) -> DataFrame:
    """Insert and return the new houses that have a price band. Their states and cities must already be stored."""
    banded_houses = new_houses.filter(F.isnotnull("house_type_id"))
    return warehouse.append(
        PROPERTIES,
        loading.with_place_ids(
            banded_houses, warehouse.read(STATES), warehouse.read(CITIES)
        ),
        batch_name,
    )


def add_details(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Insert room counts for stored houses that have none, and return the inserted rows."""
    return warehouse.append(
        DETAILS,
        loading.find_new_details(
            listings, warehouse.read(PROPERTIES), warehouse.read(DETAILS)
        ),
    )


def _quarantine_unbanded(warehouse: Warehouse, new_houses: DataFrame) -> None:
    unbanded_houses = new_houses.filter(F.isnull("house_type_id")).select(
        *LOADED_FIELDS, F.lit("no_band").alias("reason")
    )
    if warehouse.exists(UNBANDED_HOUSES):
        unbanded_houses = filter_new_rows(
            unbanded_houses, warehouse.read(UNBANDED_HOUSES), ["house_id"]
        )
    warehouse.append(UNBANDED_HOUSES, unbanded_houses)


def load(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Load materialized clean listings into the model, and return the inserted houses.

    New houses whose price matches no band are quarantined in ``unbanded_houses``; their places are still inserted.
    """
    new_houses = with_price_band(
        filter_new_rows(listings, warehouse.read(PROPERTIES), ["house_id"]),
        warehouse.read(HOUSE_TYPES),
    )
    with staged_during(
        new_houses, lambda: add_places(warehouse, listings)
    ) as staged_houses:

        def insert_houses_and_details() -> DataFrame:
            inserted_houses = add_houses(warehouse, staged_houses)
            add_details(warehouse, listings)
            return inserted_houses

        return run_concurrently(
            warehouse.spark,
            insert_houses_and_details,
            lambda: _quarantine_unbanded(warehouse, staged_houses),
        )[0]


def _read_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(Warehouse(spark, data_dir).read_spread(RAW_LISTINGS)).select(
        *LOADED_FIELDS
    )


def load_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the listings' new states, assigning surrogate keys. Return the inserted rows."""
    inserted_states = add_states(
        prepare_target_warehouse(spark, data_dir, out_dir, [STATES]),
        loading.distinct_places(_read_clean_listings(spark, data_dir)),
    )
    return inserted_states.select(
        normalise_name("state").alias("state_key"), "state", "state_id"
    )


def load_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new states, then each state's new cities, assigning surrogate keys. Return the inserted cities."""
    warehouse = prepare_target_warehouse(spark, data_dir, out_dir, [STATES, CITIES])
    inserted_cities = add_places(warehouse, _read_clean_listings(spark, data_dir))
    return (
        Model(warehouse.read)
        .with_state(inserted_cities)
        .withColumns(place_keys())
        .select(*PLACE_KEY_COLUMNS, "city", "city_id")
    )


def backfill_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing room counts from listings that match on ``house_id`` and ``sqft``. Return the inserted rows."""
    warehouse = prepare_target_warehouse(spark, data_dir, out_dir, [DETAILS])
    properties = Warehouse(spark, data_dir).read(PROPERTIES)
    return warehouse.append(
        DETAILS,
        loading.find_new_details(
            _read_clean_listings(spark, data_dir), properties, warehouse.read(DETAILS)
        ),
    )


def build_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a model and load the raw listings into it. Return its houses, read back by joining all five tables."""
    warehouse = Warehouse.for_output(spark, out_dir)
    create_model(warehouse)
    with staged(_read_clean_listings(spark, data_dir)) as listings:
        load(warehouse, listings)
    model = Model(warehouse.read)
    houses = (
        model.with_names(model.properties)
        .join(model.details, "house_id")
        .withColumns(place_keys())
    )
    place_columns = ("state_id", "state_key", "city_id", "city_key")
    return houses.select(
        "house_id",
        "price",
        "sqft",
        "street",
        *place_columns,
        "house_type_id",
        "house_type",
        "bedrooms",
        "bathrooms"
    )


def _denormalize_houses(warehouse: Warehouse, houses: DataFrame) -> DataFrame:
    """Add each house's dimension names, normalized place keys and number of detail rows."""
    model = Model(warehouse.read)
    detail_counts = model.details.groupBy("house_id").agg(
        F.count("*").alias("detail_rows")
    )
    enriched_houses = model.with_names(houses, "left").join(
        detail_counts, "house_id", "left"
    )
    return enriched_houses.withColumns(
        {**place_keys(), "detail_rows": F.zeroifnull("detail_rows")}
    )


def load_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the raw listings into an existing model. Return every house, flagging the inserted ones."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir)
    with staged_during(
        _read_clean_listings(spark, data_dir),
        lambda: target.copy_absent(source, MODEL_TABLES),
    ) as listings:
        existing_houses = target.read(PROPERTIES)
        inserted_houses = load(target, listings)
    houses = existing_houses.withColumn("is_new", F.lit(False)).unionByName(
        inserted_houses.withColumn("is_new", F.lit(True))
    )
    return _denormalize_houses(target, houses).select(
        "house_id", *DESCRIPTION_COLUMNS, "is_new"
    )


def crawl_to_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a crawl's cards to the raw table, clean that table and load it into the existing model.

    Return every house with its ``origin``: the model in ``data_dir``, its raw table, or the crawl. The last two include
    the source row's ``ingest_seq`` and ``scraped_at``. Every stage is idempotent, so a rerun completes a partial run.
    """
    source = Warehouse(spark, data_dir)
    existing_ids = source.read(PROPERTIES).select("house_id")
    max_source_seq = source.read(RAW_LISTINGS).agg(F.max("ingest_seq")).first()[0]
    target = prepare_target_warehouse(
        spark, data_dir, out_dir, [RAW_LISTINGS, *MODEL_TABLES]
    )
    crawl_search_pages(spark, data_dir, target.root)
    append_cards_to_raw_listings(target)
    raw_listings = target.read_spread(RAW_LISTINGS)
    listings = write_clean_tables(raw_listings, target)
    load(target, listings)

    lineage = filter_new_rows(
        listings.select("house_id", "ingest_seq"), existing_ids, ["house_id"]
    ).join(raw_listings.select("ingest_seq", "scraped_at").distinct(), "ingest_seq")
    origin = (
        F.when(F.isnull("ingest_seq"), "model")
        .when(F.col("ingest_seq") <= max_source_seq, "raw")
        .otherwise("crawl")
    )
    houses = _denormalize_houses(target, target.read(PROPERTIES)).join(
        lineage, "house_id", "left"
    )
    return houses.select(
        "house_id",
        origin.alias("origin"),
        "ingest_seq",
        "scraped_at",
        *DESCRIPTION_COLUMNS
    )


def pages_to_top_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = market.TOP_CITIES,
) -> DataFrame:
    """Run the end-to-end pipeline: parse pages, clean listings, load the model and return the k most expensive cities.

    Every stage writes its tables to ``out_dir`` and is idempotent, so the job can be rerun after an interruption.
    """
    warehouse = Warehouse.for_output(spark, out_dir)
    run_concurrently(
        spark,
        lambda: crawl_search_pages(spark, data_dir, warehouse.root),
        lambda: create_model(warehouse),
    )
    load(
        warehouse,
        write_clean_tables(
            warehouse.read(RAW_CARDS), warehouse, arrival=cleaning.CARD_ORDER
        ),
    )
    model = Model(warehouse.read)
    cities = model.with_city(market.summarize(model.properties, "city_id")).withColumn(
        "city_key", normalise_name("city")
    )
    top_cities = market.top_cities_by_price(cities, k, "city_key")
    return top_cities.select(
        "city_rank", "city_key", F.col("listings").alias("houses"), "avg_price"
    )


def merge_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored houses with their latest asking price and its band, which the insert-only loads never do.

    The properties table is replaced atomically. Return every house with its old and new price.
    """
    source = Warehouse(spark, data_dir)
    target = prepare_target_warehouse(spark, data_dir, out_dir, [PROPERTIES])
    existing_houses = target.read(PROPERTIES)
    latest_prices = prices.latest_prices(source.read(RAW_LISTINGS))
    merged_houses = target.replace(
        PROPERTIES,
        prices.apply_latest_prices(
            existing_houses, latest_prices, source.read(HOUSE_TYPES)
        ),
    )
    return merged_houses.join(
        existing_houses.select("house_id", F.col("price").alias("old_price")),
        "house_id",
    ).select(
        "house_id",
        "old_price",
        "price",
        "house_type_id",
        (F.col("price") != F.col("old_price")).alias("updated"),
    )


def assign_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored house's price band, and flag whether it matches the stored band."""
    model = Model(Warehouse(spark, data_dir).read)
    houses = with_price_band(
        model.properties.withColumnRenamed("house_type_id", "stored_type_id"),
        model.house_types,
    )
    band_matches = F.coalesce(
        F.col("house_type_id") == F.col("stored_type_id"), F.lit(False)
    )
    return houses.select(
        "house_id",
        "price",
        "house_type_id",
        "house_type",
        "stored_type_id",
        band_matches.alias("agrees"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate the model's key, not-null or length constraints. A valid model returns no rows."""
    return constraints.find_violations(Warehouse(spark, data_dir).read)
