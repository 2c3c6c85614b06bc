"""Standard rules for parsing a listing card's raw text into typed fields.

Existing models were loaded with these rules, so their limitations are preserved for compatibility: single-character
bathroom counts, no prices in millions and no unit numbers in addresses. See ``repaired`` for rules without these
limitations. Unparseable text returns null instead of raising an error.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that follows the house id in a listing URL.
ID_MARKER = "_zpid"

# Markers in a details string such as "3 bds2 ba1,500 sqft" or "Studio1 ba450 sqft".
BEDROOM_MARKER = " bd"
BATHROOM_MARKER = " ba"
AREA_MARKER = "sqft"
STUDIO_MARKER = "studio"
UNKNOWN_MARKER = "--"

# Symbols in a price string and their replacements.
PRICE_SYMBOLS = {"$": "", ",": "", "+": "", "K": "000", "k": "000"}

ADDRESS_FIELDS = ("street", "city", "state", "zip_code")
DETAIL_FIELDS = ("bedrooms", "bathrooms", "sqft")
LISTING_FIELDS = ("price", *ADDRESS_FIELDS, *DETAIL_FIELDS)


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Blank or sign-only text is 0; anything else is null."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int")).when(
        text.rlike(r"\A *+[+-]? *\z"), 0
    )


def house_id(url: Column, marker: str = ID_MARKER) -> Column:
    """Extract the non-empty id between the URL's first ``marker`` (case-insensitive) and the preceding slash."""
    path = F.regexp_replace(url, f"(?is){re.escape(marker)}.*", "")
    has_id = (path != url) & path.contains("/") & ~path.endswith("/")
    return F.when(has_id, F.substring_index(path, "/", -1))


def _expand_price_symbols(text: Column) -> Column:
    for symbol, replacement in PRICE_SYMBOLS.items():
        text = F.replace(text, F.lit(symbol), F.lit(replacement))
    return text


def normalise_price_text(text: Column) -> Column:
    """Strip currency formatting and expand "K" to "000". Return null for fractional or unknown prices."""
    return F.when(
        ~text.contains(".") & ~text.contains(UNKNOWN_MARKER),
        _expand_price_symbols(text),
    )


def price(text: Column) -> Column:
    """Parse a price in whole dollars."""
    return parse_int(_expand_price_symbols(text)).cast("bigint")


def parse_asking_price(text: Column) -> Column:
    """Parse a positive price in whole dollars. Any other value is null and is excluded from price histories."""
    digits = _expand_price_symbols(text)
    return F.when(digits.rlike(r"\A *0*[1-9][0-9]* *\z"), digits.try_cast("int")).cast(
        "bigint"
    )


def parse_address_fields(address: Column) -> dict[str, Column]:
    """Parse street, city, state and zip code by position from "street, city, ST 12345"."""
    parts = F.split(address, ",", 3)
    return {
        "street": F.get(parts, 0),
        "city": F.when(F.size(parts) == 3, F.ltrim(F.get(parts, 1))),
        "state": F.ltrim(F.substring(F.get(parts, 2), 1, 3)),
        "zip_code": F.when(F.length(address) >= 5, F.substring(address, -5, 5)),
    }


def parse_detail_fields(details: Column) -> dict[str, Column]:
    """Parse bedrooms, bathrooms and area, splitting the details string at the first bathroom marker."""
    text = F.lower(details)
    marker_pos = F.instr(text, BATHROOM_MARKER)
    rooms_text = F.substring(text, 1, marker_pos - 1)
    area_text = F.when(
        marker_pos > 0, F.substr(text, marker_pos + len(BATHROOM_MARKER))
    )
    leading_count = F.regexp_extract(text, r"\A([0-9]+) ", 1)
    has_bedrooms = text.contains(BEDROOM_MARKER) & (leading_count != "")
    has_area = (
        area_text.contains(AREA_MARKER)
        & ~rooms_text.contains(AREA_MARKER)
        & ~area_text.contains(UNKNOWN_MARKER)
    )
    return {
        "bedrooms": F.when(has_bedrooms, leading_count.try_cast("int")).when(
            rooms_text.contains(STUDIO_MARKER), 0
        ),
        "bathrooms": F.when(
            rooms_text != "", parse_int(F.substring(rooms_text, -1, 1))
        ),
        "sqft": F.when(
            has_area,
            parse_int(remove_commas(F.substring_index(area_text, AREA_MARKER, 1))),
        ),
    }


def standard_rules() -> dict[str, Column]:
    """Return expressions that parse all listing fields from the ``price``, ``address`` and ``details`` columns."""
    return {
        "price": price(F.col("price")),
        **parse_address_fields(F.col("address")),
        **parse_detail_fields(F.col("details")),
    }
