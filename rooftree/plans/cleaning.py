"""Jobs that parse, clean and deduplicate the raw listings, quarantine rejected rows and reconcile row counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions import fields
from rooftree.functions.fields import standard_rules
from rooftree.functions.repaired import repaired_rules
from rooftree.operators import cleaning
from rooftree.operators.cleaning import LISTING_ORDER, RAW_TEXT_COLUMNS, FieldRules
from rooftree.operators.rows import alias_columns
from rooftree.sources.schemas import HOUSE_TYPES, PROPERTIES, RAW_LISTINGS
from rooftree.sources.warehouse import Warehouse

CLEAN_LISTINGS = "clean_listings"
DROPPED_LISTINGS = "dropped_listings"
REJECTED_LISTINGS = "rejected_listings"


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read_spread(RAW_LISTINGS)


def _select_from_raw(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Column]
) -> DataFrame:
    return (
        Warehouse(spark, data_dir)
        .read(RAW_LISTINGS)
        .select("ingest_seq", *alias_columns(columns))
    )


def parse_house_id(
    spark: SparkSession, data_dir: str, marker: str = fields.ID_MARKER
) -> DataFrame:
    """Extract the house id from each raw row's link."""
    return _select_from_raw(
        spark, data_dir, {"house_id": fields.house_id(F.col("links"), marker)}
    )


def parse_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw row's address into street, city, state and zip code."""
    return _select_from_raw(
        spark, data_dir, fields.parse_address_fields(F.col("address"))
    )


def parse_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bedrooms, bathrooms and area from each raw row's details."""
    return _select_from_raw(
        spark, data_dir, fields.parse_detail_fields(F.col("details"))
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's price into whole dollars and return it with the normalised price text."""
    raw_price = F.col("price")
    return _select_from_raw(
        spark,
        data_dir,
        {
            "price_text": fields.normalise_price_text(raw_price),
            "price": fields.price(raw_price),
        },
    )


def deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest ingested raw row for each house. Rows with a null house id collapse into one."""
    return cleaning.deduplicate(_read_raw_listings(spark, data_dir)).select(
        "ingest_seq", "house_id", *RAW_TEXT_COLUMNS, "scraped_at"
    )


def write_clean_tables(
    raw_df: DataFrame,
    target: Warehouse,
    rules: FieldRules = standard_rules,
    arrival: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Overwrite ``clean_listings`` and ``dropped_listings`` from a single read of the input and return the clean table.

    The raw text columns make up most of the bytes and are written only once. ``typed`` holds the fields that parsed.
    """
    validated_df = cleaning.clear_accepted_raw_texts(
        cleaning.validate_listings(raw_df, rules, arrival)
    )
    output_df = validated_df.select(
        *arrival, "house_id", *RAW_TEXT_COLUMNS, "reason", "typed"
    )
    with target.splitting_off(
        DROPPED_LISTINGS, output_df, F.isnotnull("reason")
    ) as valid_df:
        return target.replace(
            CLEAN_LISTINGS, cleaning.get_accepted_rows(valid_df, arrival)
        )


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one complete, typed row per house and quarantine all other raw rows with a rejection reason."""
    return write_clean_tables(
        _read_raw_listings(spark, data_dir), Warehouse.for_output(spark, out_dir)
    )


def clean_listings_repaired(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw table using the repaired rules, which preserve units, half baths and prices in millions."""
    return write_clean_tables(
        _read_raw_listings(spark, data_dir),
        Warehouse.for_output(spark, out_dir),
        repaired_rules,
    )


def rejected_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that are dropped during cleaning or match no price band, with a rejection reason."""
    price_bands_df = Warehouse(spark, data_dir).read(HOUSE_TYPES)
    validated_df = cleaning.validate_price_band(
        cleaning.validate_listings(_read_raw_listings(spark, data_dir)), price_bands_df
    )
    return Warehouse.for_output(spark, out_dir).replace(
        REJECTED_LISTINGS, cleaning.get_rejected_rows(validated_df)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw row counts by outcome to verify that a load drops no rows silently."""
    warehouse = Warehouse(spark, data_dir)
    return cleaning.reconcile(
        _read_raw_listings(spark, data_dir),
        warehouse.read(HOUSE_TYPES),
        warehouse.read(PROPERTIES),
    )


def parser_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-field differences between the standard and repaired parsing rules."""
    return cleaning.compare_rules(
        _read_raw_listings(spark, data_dir), standard_rules, repaired_rules
    )
