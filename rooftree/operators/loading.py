"""Incremental loading: derive the rows that cleaned listings add to each model table, excluding existing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.places import normalise_name, place_keys
from rooftree.operators.joins import broadcast_if_small, skew_join, filter_new_rows
from rooftree.operators.rows import alias_columns


def distinct_places(listings: DataFrame) -> DataFrame:
    """Deduplicate state and city pairs by their normalised keys, keeping one spelling of each."""
    return listings.groupBy(*alias_columns(place_keys())).agg(
        F.min("state").alias("state"), F.min("city").alias("city")
    )


def _state_ids(states: DataFrame) -> DataFrame:
    grouped = broadcast_if_small(states).groupBy(
        normalise_name("state").alias("state_key")
    )
    return grouped.agg(F.min("state_id").alias("state_id"))


def _city_ids(cities: DataFrame) -> DataFrame:
    grouped = broadcast_if_small(cities).groupBy(
        "state_id", normalise_name("city").alias("city_key")
    )
    return grouped.agg(F.min("city_id").alias("city_id"))


def find_new_states(places: DataFrame, states: DataFrame) -> DataFrame:
    """Return the new states in the output of ``distinct_places``, without ids."""
    new_places = filter_new_rows(
        places, states.withColumn("state_key", normalise_name("state")), ["state_key"]
    )
    return new_places.groupBy("state_key").agg(F.min("state").alias("state"))


def find_new_cities(
    places: DataFrame, states: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the new cities in the output of ``distinct_places``, without ids. Their states must already exist."""
    with_state_id = skew_join(places, _state_ids(states), ["state_key"], "inner")
    return filter_new_rows(
        with_state_id,
        cities.withColumn("city_key", normalise_name("city")),
        ["state_id", "city_key"],
    )


def with_place_ids(
    listings: DataFrame, states: DataFrame, cities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``state_id`` and ``city_id`` by name. Duplicate places resolve to their lowest id."""
    with_state_id = skew_join(
        listings.withColumns(place_keys()), _state_ids(states), ["state_key"], how
    )
    return skew_join(with_state_id, _city_ids(cities), ["state_id", "city_key"], how)


def find_new_details(
    listings: DataFrame, properties: DataFrame, details: DataFrame
) -> DataFrame:
    """Return room counts for existing houses that have none, taken from listings with a matching ``sqft``."""
    return (
        filter_new_rows(listings, details.select("house_id").distinct(), ["house_id"])
        .join(
            properties.select("house_id", F.col("sqft").alias("stored_sqft")),
            "house_id",
        )
        .filter(F.col("sqft") == F.col("stored_sqft"))
        .select("house_id", "bedrooms", "bathrooms")
    )
