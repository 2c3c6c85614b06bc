"""DuckDB reference queries for the expected output of the streaming jobs once all files are processed."""

from rooftree.plans.cleaning_sql import IS_COMPLETE, STANDARD_FIELDS
from rooftree.plans.loading_sql import PLACE_KEYS, band_subquery
from rooftree.plans.security_sql import CAPTURE_AUDIT
from rooftree.plans.trends_sql import PRICE_OBSERVATIONS

_ROWS_WITH_PRICE_BAND = f"""
SELECT * FROM (SELECT DISTINCT *, {band_subquery("price", "house_type")} AS house_type FROM ({STANDARD_FIELDS}))
WHERE house_type IS NOT NULL
"""

STREAM_LOAD_MODEL = f"""
SELECT house_id, price::DOUBLE AS price, sqft::DOUBLE AS sqft, street, {PLACE_KEYS}, house_type, bedrooms, bathrooms
FROM (SELECT * FROM ({_ROWS_WITH_PRICE_BAND}) WHERE {IS_COMPLETE}) ANTI JOIN model_properties USING (house_id)
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY ingest_seq) = 1
"""

STREAM_LATEST_PRICES = f"""
SELECT house_id, price, ingest_seq, min(scraped_at) OVER (PARTITION BY house_id) AS first_seen_at,
       scraped_at AS last_seen_at
FROM ({PRICE_OBSERVATIONS}) QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY scraped_at DESC, ingest_seq DESC) = 1
"""

STREAM_BAND_MIX = f"""
SELECT date_trunc('week', scraped_at)::DATE AS week_start, house_type, count(*) AS sightings, avg(price) AS avg_price
FROM ({_ROWS_WITH_PRICE_BAND}) WHERE price > 0 GROUP BY ALL
"""

STREAM_CAPTURE_AUDIT = (
    f"SELECT * EXCLUDE (session_id, statement_text) FROM ({CAPTURE_AUDIT})"
)
