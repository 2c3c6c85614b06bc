"""Extract and parse the property facts on a listing's detail page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.fields import remove_commas

# Zero-based index of each fact among a page's fact elements.
FACT_POSITIONS = {"property_type": 0, "year_built": 1, "price_per_sqft": 4}


def extract_fact_texts(facts: Column) -> dict[str, Column]:
    """Extract each named fact from an array of strings, returning null if its index is out of bounds."""
    return {name: F.get(facts, position) for name, position in FACT_POSITIONS.items()}


def parse_facts() -> dict[str, Column]:
    """Parse the ``extract_fact_texts`` columns, such as "Condo", "Built in 1998" and "$300/sqft", into typed values."""
    property_type, year_built, price_per_sqft = (
        F.trim(name) for name in FACT_POSITIONS
    )
    return {
        "property_type": F.nullif(F.lower(property_type), F.lit("")),
        "year_built": _extract_int(year_built, r"(?i)\Abuilt in ([0-9]{4})\z"),
        "price_per_sqft": _extract_int(
            remove_commas(price_per_sqft), r"(?i)\A\$([0-9]{1,9})/sqft\z"
        ),
    }


def _extract_int(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("int")
