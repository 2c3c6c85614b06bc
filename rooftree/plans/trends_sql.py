"""DuckDB SQL equivalents of the exact (non-approximate) price history jobs."""

from rooftree.plans.cleaning_sql import IS_COMPLETE, STANDARD_FIELDS
from rooftree.plans.loading_sql import PLACE_KEYS

PRICE_OBSERVATIONS = f"""
SELECT DISTINCT ingest_seq, house_id, scraped_at, price FROM ({STANDARD_FIELDS}) WHERE house_id NOTNULL AND price > 0
"""

PRICE_CHANGES = f"""
SELECT *, 100 * (new_price - old_price) / old_price AS change_pct
FROM (SELECT ingest_seq, house_id, scraped_at,
             lag(price) OVER (PARTITION BY house_id ORDER BY scraped_at, ingest_seq) AS old_price, price AS new_price
      FROM ({PRICE_OBSERVATIONS}))
WHERE old_price <> new_price
"""

_COMPLETE_OBSERVATIONS = f"SELECT * FROM (SELECT * FROM ({STANDARD_FIELDS}) WHERE {IS_COMPLETE}) WHERE price > 0"

TIME_ON_MARKET = f"""
WITH houses AS (
    SELECT {PLACE_KEYS}, scraped_at::DATE - (first(scraped_at) OVER history)::DATE AS days,
           price < first(price) OVER history AS reduced
    FROM ({_COMPLETE_OBSERVATIONS}) WINDOW history AS (PARTITION BY house_id ORDER BY scraped_at, ingest_seq)
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY scraped_at DESC, ingest_seq DESC) = 1
)
SELECT state_key, city_key, count(*) AS houses, avg(days) AS avg_days_listed, max(days)::INT AS max_days_listed,
       100 * avg(reduced::INT) AS reduced_pct
FROM houses GROUP BY ALL
"""

MONTHLY_ASKING_PRICES = f"""
SELECT house_id, {PLACE_KEYS}, date_trunc('month', scraped_at)::DATE AS month_start, price FROM ({_COMPLETE_OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY house_id, month_start ORDER BY scraped_at DESC, ingest_seq DESC) = 1
"""

MONTHLY_PRICE_TREND = f"""
WITH months AS (
    SELECT state_key, city_key, month_start, count(*) AS houses, avg(price) AS avg_price, median(price) AS median_price
    FROM ({MONTHLY_ASKING_PRICES}) GROUP BY ALL
)
SELECT m.*, p.median_price AS previous_median
FROM months m LEFT JOIN months p
     ON m.state_key = p.state_key AND m.city_key = p.city_key AND m.month_start = p.month_start + INTERVAL 1 MONTH
"""
