"""Normalised join keys for place names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Composite key that identifies a city.
PLACE_KEY_COLUMNS = ("state_key", "city_key")


def normalise_name(name: Column | str) -> Column:
    """Lowercase a state or city name and trim trailing spaces. Accents are preserved."""
    return F.lower(F.rtrim(name))


def place_keys() -> dict[str, Column]:
    """Derive ``state_key`` and ``city_key`` from the ``state`` and ``city`` columns."""
    return {"state_key": normalise_name("state"), "city_key": normalise_name("city")}


def full_address(
    street: Column | str, city: Column | str, state: Column | str
) -> Column:
    """Concatenate street, city and state with commas. Return null if any part is null."""
    return F.concat(street, F.lit(", "), city, F.lit(", "), state)


def normalise_address(address: Column | str) -> Column:
    """Lowercase and trim an address, and collapse repeated spaces."""
    return F.regexp_replace(F.lower(F.trim(address)), "  +", " ")
