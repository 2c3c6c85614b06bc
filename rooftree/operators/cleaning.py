"""Deduplicate, parse and validate raw listings into one typed row per house, with a reason for each rejected row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.fields import (
    ADDRESS_FIELDS,
    DETAIL_FIELDS,
    LISTING_FIELDS,
    house_id,
    standard_rules,
)
from rooftree.operators.bands import with_price_band
from rooftree.operators.rows import (
    any_null,
    explode_rows,
    keep_first,
    alias_columns,
    update_where,
    with_columns_no_pushdown,
)

FieldRules = Callable[[], dict[str, Column]]

# Columns that identify a raw row and define the ingestion order.
LISTING_ORDER = ("ingest_seq",)
CARD_ORDER = ("fetch_id", "card_no")

PARSED_TEXT_COLUMNS = ("price", "address", "details")
RAW_TEXT_COLUMNS = (*PARSED_TEXT_COLUMNS, "links")


def with_house_id(raw: DataFrame) -> DataFrame:
    """Add the ``house_id`` extracted from each row's link."""
    return with_columns_no_pushdown(raw, {"house_id": house_id(F.col("links"))})


def deduplicate(raw: DataFrame, order_by: Sequence[str] = LISTING_ORDER) -> DataFrame:
    """Keep the earliest row per house, whether or not it is valid. Rows with a null house id form one group."""
    return keep_first(with_house_id(raw), ["house_id"], order_by)


def deduplicate_and_parse(
    raw: DataFrame,
    rules: FieldRules = standard_rules,
    order_by: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Parse the earliest row per house into typed, nullable fields. Duplicates are dropped before parsing."""
    with_ids = with_house_id(raw).dropna(subset="house_id").drop("links")
    parsed = with_columns_no_pushdown(
        keep_first(with_ids, ["house_id"], order_by), rules()
    )
    return parsed.select("house_id", *order_by, *LISTING_FIELDS, "scraped_at")


def clean(
    raw: DataFrame,
    rules: FieldRules = standard_rules,
    order_by: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Return the houses whose earliest row is complete. A later duplicate never replaces an invalid first row."""
    return deduplicate_and_parse(raw, rules, order_by).dropna(subset=LISTING_FIELDS)


def with_rejection_reason(
    df: DataFrame, is_duplicate: Column, rules: FieldRules = standard_rules
) -> DataFrame:
    """Add the parsed ``typed`` struct and the first applicable rejection ``reason`` (null for valid rows).

    The input must have a ``house_id`` column. Duplicates' text columns are masked with nulls to skip parsing them.
    """
    masked = df.withColumns(
        {f"_{name}": F.col(name) for name in PARSED_TEXT_COLUMNS}
        | {name: F.when(~is_duplicate, F.col(name)) for name in PARSED_TEXT_COLUMNS}
    )
    parsed = (
        with_columns_no_pushdown(masked, {"typed": F.struct(*alias_columns(rules()))})
        .drop(*PARSED_TEXT_COLUMNS)
        .withColumnsRenamed({f"_{name}": name for name in PARSED_TEXT_COLUMNS})
    )
    reason = (
        F.when(F.isnull("house_id"), "no_house_id")
        .when(is_duplicate, "duplicate")
        .when(F.isnull("typed.price"), "bad_price")
        .when(any_null(f"typed.{name}" for name in ADDRESS_FIELDS), "bad_address")
        .when(any_null(f"typed.{name}" for name in DETAIL_FIELDS), "bad_details")
    )
    return parsed.withColumn("reason", reason)


def validate_listings(
    raw: DataFrame,
    rules: FieldRules = standard_rules,
    order_by: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Return each raw row once with its validation result, for ``get_accepted_rows`` and ``get_rejected_rows`` to split.

    The earliest row per house is found by aggregation and joined back on the ``order_by`` columns rather than on
    ``house_id``, so the many duplicates of a promoted listing do not skew the join.
    """
    with_ids = with_house_id(raw.select(*order_by, "links")).dropna(subset="house_id")
    sort_key = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    first_rows = with_ids.groupBy("house_id").agg(
        *(F.min_by(name, sort_key).alias(name) for name in order_by)
    )
    flagged = raw.dropDuplicates(list(order_by)).join(
        first_rows.select(*order_by, F.lit(True).alias("_first")),
        list(order_by),
        "left",
    )
    return with_rejection_reason(
        with_house_id(flagged), F.isnull("_first"), rules
    ).drop("_first")


def validate_price_band(validated: DataFrame, bands: DataFrame) -> DataFrame:
    """Add each row's price band and reject otherwise valid rows that match no band."""
    with_bands = with_price_band(validated, bands, "typed.price")
    return with_bands.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull("house_type_id"), "no_band"))
    )


def clear_accepted_raw_texts(validated: DataFrame) -> DataFrame:
    """Set the raw text columns of accepted rows to null, so that raw text is stored only for rejected rows."""
    return update_where(
        validated, F.isnull("reason"), dict.fromkeys(RAW_TEXT_COLUMNS, F.lit(None))
    )


def get_accepted_rows(
    validated: DataFrame, order_by: Sequence[str] = LISTING_ORDER
) -> DataFrame:
    """Return the valid rows with their typed fields."""
    return validated.filter(F.isnull("reason")).select("house_id", *order_by, "typed.*")


def get_rejected_rows(
    validated: DataFrame, order_by: Sequence[str] = LISTING_ORDER
) -> DataFrame:
    """Return the rejected rows with their original text and rejection reason."""
    return validated.filter(F.isnotnull("reason")).select(
        *order_by, "house_id", *RAW_TEXT_COLUMNS, "reason"
    )


def reconcile(raw: DataFrame, bands: DataFrame, properties: DataFrame) -> DataFrame:
    """Count raw rows by outcome for each scrape day. The outcome counts sum to ``raw_rows``."""
    scrape_day = F.col("scraped_at").cast("date").alias("scrape_day")
    raw_counts = (
        raw.groupBy(
            scrape_day,
            "ingest_seq",
            house_id(F.col("links")).isNotNull().alias("has_id"),
        )
        .count()
        .groupBy("scrape_day")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(F.col("count") - 1).alias("redelivered"),
            F.count_if(~F.col("has_id")).alias("no_house_id"),
            F.count_if("has_id").alias("identified"),
        )
    )
    houses = with_price_band(deduplicate_and_parse(raw), bands).join(
        properties.select("house_id", F.lit(True).alias("is_known")), "house_id", "left"
    )
    outcome_names = ("incomplete", "no_band", "known_houses", "new_houses")
    outcome = (
        F.when(any_null(LISTING_FIELDS), "incomplete")
        .when(F.isnull("house_type_id"), "no_band")
        .when(F.col("is_known"), "known_houses")
        .otherwise("new_houses")
    )
    outcome_counts = (
        houses.select(scrape_day, outcome.alias("fate"))
        .groupBy("scrape_day")
        .agg(
            F.count("*").alias("houses"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcome_names),
        )
    )
    duplicates = (F.col("identified") - F.col("houses")).alias("duplicates")
    return (
        raw_counts.join(outcome_counts, "scrape_day", "left")
        .fillna(0)
        .select(
            "scrape_day",
            "raw_rows",
            "redelivered",
            "no_house_id",
            duplicates,
            *outcome_names,
        )
    )


def compare_rules(
    raw: DataFrame, original_rules: FieldRules, repaired_rules: FieldRules
) -> DataFrame:
    """Count, per field, the rows where two rule sets agree, disagree, or where only one or neither parses a value."""
    parsed_columns = {
        "old": F.struct(*alias_columns(original_rules())),
        "new": F.struct(*alias_columns(repaired_rules())),
    }

    def count_outcomes(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        conditions = {
            "agree": old == new,
            "disagree": old != new,
            "only_original": old.isNotNull() & new.isNull(),
            "only_repaired": old.isNull() & new.isNotNull(),
            "neither": old.isNull() & new.isNull(),
        }
        return F.struct(
            *(
                F.count_if(condition).alias(outcome)
                for outcome, condition in conditions.items()
            )
        ).alias(name)

    counts = with_columns_no_pushdown(raw, parsed_columns).agg(
        *map(count_outcomes, LISTING_FIELDS)
    )
    per_field = explode_rows(
        {"field_name": F.lit(name), "tally": F.col(name)} for name in LISTING_FIELDS
    )
    return counts.select(per_field).select("field_name", "tally.*")
