"""DuckDB SQL equivalents of the loading jobs. Jobs that return new ids are omitted, as id order is unspecified."""

from rooftree.plans.cleaning_sql import CLEAN_LISTINGS, STANDARD_FIELDS


def band_subquery(price_expr: str, column: str) -> str:
    """Build a scalar subquery that selects ``column`` from the lowest-id band containing the price."""
    return f"""(SELECT arg_min(band.{column}, band.house_type_id) FROM model_house_types band
                WHERE {price_expr} BETWEEN band.min_price AND band.max_price)"""


def normalize_name(name_expr: str) -> str:
    """Build a SQL expression that normalizes a place name for use as a join key.

    The dotted capital I is special-cased: Unicode lower-casing keeps the dot, but DuckDB drops it.
    """
    return f"lower(replace(rtrim({name_expr}, ' '), 'İ', 'i\N{COMBINING DOT ABOVE}'))"


PLACE_KEYS = (
    f"{normalize_name('state')} AS state_key, {normalize_name('city')} AS city_key"
)

BACKFILL_DETAILS = f"""
SELECT house_id, bedrooms, bathrooms FROM ({CLEAN_LISTINGS}) JOIN model_properties USING (house_id, sqft)
ANTI JOIN model_details USING (house_id)
"""

LOAD_MODEL = f"""
WITH clean AS MATERIALIZED (SELECT *, {band_subquery("price", "house_type")} AS house_type FROM ({CLEAN_LISTINGS})),
houses AS (
    SELECT house_id, price, sqft, street, state, city, house_type, false AS is_new
    FROM model_properties p LEFT JOIN model_states s ON p.state_id = s.state_id LEFT JOIN model_cities USING (city_id)
    LEFT JOIN model_house_types USING (house_type_id)
    UNION ALL
    SELECT house_id, price, sqft, street, state, city, house_type, true
    FROM clean ANTI JOIN model_properties USING (house_id) WHERE house_type IS NOT NULL
)
SELECT house_id, price, sqft, street, {PLACE_KEYS}, house_type,
       greatest((SELECT count(*) FROM model_details d WHERE d.house_id = h.house_id),
                (SELECT count(*) FROM clean c WHERE c.house_id = h.house_id AND c.sqft = h.sqft)) AS detail_rows,
       is_new
FROM houses h
"""

MERGE_LATEST_PRICES = f"""
WITH latest AS (
    SELECT house_id, price AS asked, {band_subquery("price", "house_type_id")} AS asked_band
    FROM ({STANDARD_FIELDS}) WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY scraped_at DESC, ingest_seq DESC) = 1
)
SELECT house_id, price AS old_price, if(updated, asked, price) AS price,
       if(updated, asked_band, house_type_id) AS house_type_id, updated
FROM (SELECT *, asked_band IS NOT NULL AND asked <> price AS updated
      FROM model_properties LEFT JOIN latest USING (house_id))
"""

ASSIGN_PRICE_BANDS = f"""
SELECT *, coalesce(house_type_id = stored_type_id, false) AS agrees
FROM (SELECT house_id, price, {band_subquery("price", "house_type_id")} AS house_type_id,
             {band_subquery("price", "house_type")} AS house_type, p.house_type_id AS stored_type_id
      FROM model_properties p)
"""


def _violation_query(rule: str, qualified_column: str, condition: str) -> str:
    table, column = qualified_column.split(".")
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
                      coalesce(v::VARCHAR, '') AS bad_value
               FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS n FROM {table})
               WHERE {condition}"""


_PRIMARY_KEYS = (
    "model_states.state_id",
    "model_cities.city_id",
    "model_house_types.house_type_id",
    "model_properties.house_id",
)
_REQUIRED_COLUMNS = (
    "model_states.state",
    "model_cities.city",
    "model_house_types.house_type",
    "model_properties.price",
    "model_properties.sqft",
    "model_details.bedrooms",
    "model_details.bathrooms",
)
_MAX_LENGTHS = {
    "model_states.state": 100,
    "model_cities.city": 100,
    "model_house_types.house_type": 50,
    "model_properties.street": 200,
    "model_properties.house_id": 10,
    "model_details.house_id": 10,
}
_FOREIGN_KEYS = {
    "model_cities.state_id": "model_states WHERE state_id = v",
    "model_properties.city_id": "model_cities WHERE city_id = v",
    "model_properties.house_type_id": "model_house_types WHERE house_type_id = v",
    "model_details.house_id": "model_properties WHERE house_id = v",
}
_VIOLATING_ROWS = " UNION ALL ".join(
    [
        *(_violation_query("primary_key", column, "n > 1") for column in _PRIMARY_KEYS),
        *(
            _violation_query("not_null", column, "v IS NULL")
            for column in (*_PRIMARY_KEYS, *_REQUIRED_COLUMNS)
        ),
        *(
            _violation_query("length", column, f"length(v) > {max_length}")
            for column, max_length in _MAX_LENGTHS.items()
        ),
        *(
            _violation_query(
                "foreign_key",
                column,
                f"v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent_lookup})",
            )
            for column, parent_lookup in _FOREIGN_KEYS.items()
        ),
    ]
)

CONSTRAINT_VIOLATIONS = (
    f"SELECT *, count(*) AS row_count FROM ({_VIOLATING_ROWS}) GROUP BY ALL"
)
