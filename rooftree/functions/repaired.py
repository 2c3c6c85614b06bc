"""Parsing rules that extend the standard ones to unit numbers, ZIP+4 codes, half baths and prices in millions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.fields import remove_commas

# Accepted formats. An address is "street, city, ST 12345", with an optional ZIP+4 suffix.
CITY_PATTERN = r"(?s)\A\s*(.+?)\s*\z"
STATE_AND_ZIP_PATTERN = r"(?i)\A\s*([a-z]{2}\s+\d{5})(?:-\d{4})?\s*\z"
BEDROOMS_PATTERN = r"(?i)\A\s*(\d+) bd"
BATHROOMS_PATTERN = r"(?i)(?<!\d)(\d+(?:\.\d+)?) ba"
AREA_PATTERN = r"(?i) ba\s*([\d,]+)\s*sqft"
STUDIO_PATTERN = r"(?is)studio.* ba"
PRICE_PATTERN = r"(?i)\A\s*\$?([\d,]+(?:\.\d+)?[km]?)\+?\s*\z"


def price(text: Column) -> Column:
    """Parse a price, rounded down to whole dollars, with "K" for thousands and "M" for millions.

    The decimal point is shifted with string operations, so the result is exact for any number of decimal places.
    """
    amount = F.lower(remove_commas(F.regexp_extract(text, PRICE_PATTERN, 1)))
    exponent = (
        F.when(amount.endswith("k"), 3).when(amount.endswith("m"), 6).otherwise(0)
    )
    number = F.rtrim(amount, F.lit("km"))
    integer_part, fractional_part = (
        F.split_part(number, F.lit("."), F.lit(part)) for part in (1, 2)
    )
    dollars = F.concat(
        F.when(number != "", "0"), integer_part, F.rpad(fractional_part, exponent, "0")
    )
    return dollars.try_cast("bigint")


def address_fields(address: Column) -> dict[str, Column]:
    """Parse street, city, state and zip code from right to left, so that the street may contain commas."""
    parts = F.split(address, ",")
    street = F.call_function("substring_index", address, F.lit(","), F.size(parts) - 2)
    city = F.regexp_extract(F.try_element_at(parts, F.lit(-2)), CITY_PATTERN, 1)
    state_and_zip = F.regexp_extract(
        F.try_element_at(parts, F.lit(-1)), STATE_AND_ZIP_PATTERN, 1
    )
    is_valid = (
        (F.size(parts) > 2)
        & (city != "")
        & (state_and_zip != "")
        & ~street.contains("\n")
    )
    fields = {
        "street": street,
        "city": city,
        "state": F.upper(F.substring(state_and_zip, 1, 2)),
        "zip_code": F.substring(state_and_zip, -5, 5),
    }
    return {name: F.when(is_valid, value) for name, value in fields.items()}


def detail_fields(details: Column) -> dict[str, Column]:
    """Parse bedrooms, bathrooms (including fractional counts) and area."""
    bedrooms = F.regexp_extract(details, BEDROOMS_PATTERN, 1)
    bathrooms = F.regexp_extract(details, BATHROOMS_PATTERN, 1).try_cast("double")
    return {
        "bedrooms": F.when(bedrooms != "", bedrooms.try_cast("int")).when(
            details.rlike(STUDIO_PATTERN), 0
        ),
        "bathrooms": F.nullif(bathrooms, F.lit(float("inf"))),
        "sqft": remove_commas(F.regexp_extract(details, AREA_PATTERN, 1)).try_cast(
            "int"
        ),
    }


def repaired_rules() -> dict[str, Column]:
    """Return expressions that parse all listing fields from the ``price``, ``address`` and ``details`` columns."""
    return {
        "price": price(F.col("price")),
        **address_fields(F.col("address")),
        **detail_fields(F.col("details")),
    }
