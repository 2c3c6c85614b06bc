"""DuckDB SQL equivalents of the dashboard jobs, for the dashboard's saved views."""

from rooftree.plans.market_sql import BAND_PERCENTAGES

_HOUSES_WITH_NAMES = """
SELECT house_id, price, sqft, street, state, city, house_type, min_price, max_price
FROM model_properties p JOIN model_states s ON p.state_id = s.state_id JOIN model_cities USING (city_id)
JOIN model_house_types USING (house_type_id)
"""

_IN_BUSIEST_STATES = "state IN ('QA', 'ZE', 'XO') AND price BETWEEN 100000 AND 20000000"

HOUSES_IN_BUSIEST_STATES = (
    f"SELECT house_id FROM ({_HOUSES_WITH_NAMES}) WHERE {_IN_BUSIEST_STATES}"
)

LISTING_WIDE = f"SELECT h.*, bedrooms, bathrooms FROM ({_HOUSES_WITH_NAMES}) h LEFT JOIN model_details USING (house_id)"

PROFILE_LISTINGS = f"""
SELECT column_name,
       CASE WHEN column_name LIKE '%price' OR column_name = 'sqft' THEN 'double'
            WHEN column_name LIKE '%rooms' THEN 'int' ELSE 'string' END AS data_type,
       total_rows, non_null_rows
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({LISTING_WIDE}))
UNPIVOT (non_null_rows FOR column_name IN
         (house_id, price, sqft, street, state, city, house_type, min_price, max_price, bedrooms, bathrooms))
"""

FILTER_LISTINGS = f"""
SELECT * EXCLUDE (min_price, max_price) FROM ({LISTING_WIDE})
WHERE state IN ('QA', 'ZE') AND city IN ('Port Velmora', 'Drennick', 'Cañavrel') AND price BETWEEN 200000 AND 999999
"""

FILTER_OPTIONS = f"""
WITH houses AS ({_HOUSES_WITH_NAMES})
SELECT 'states' AS list_name, state AS option_name FROM houses
UNION SELECT 'cities_all', city FROM houses
UNION SELECT 'cities_chosen', city FROM houses WHERE state IN ('QA', 'ZE')
"""

PRICE_BOUNDS = f"""
WITH houses AS ({_HOUSES_WITH_NAMES})
SELECT 'default' AS selection, min(price) AS lowest_price, max(price) AS highest_price FROM houses
UNION ALL SELECT 'cleared', min(price), max(price) FROM houses
UNION ALL SELECT 'one_state', min(price), max(price) FROM houses WHERE state = 'ZE'
UNION ALL SELECT 'one_city', min(price), max(price) FROM houses WHERE city = 'Drennick'
UNION ALL SELECT 'unknown', min(price), max(price) FROM houses WHERE state = 'ZZ'
"""

PRICE_SLIDER_MARKS = f"""
WITH placed AS (SELECT floor(price / 500000)::BIGINT * 500000 AS mark, house_id FROM ({_HOUSES_WITH_NAMES})),
marks AS (SELECT unnest(generate_series(min(mark), max(mark), 500000)) AS mark FROM placed)
SELECT mark, '$' || format('{{:,}}', mark) AS label, count(house_id) AS houses
FROM marks LEFT JOIN placed USING (mark) GROUP BY mark ORDER BY mark
"""

DASHBOARD_GAUGES = f"""
WITH wide AS (SELECT * FROM ({LISTING_WIDE}) WHERE price BETWEEN 0 AND 99000000)
SELECT 'default' AS selection, count(*) AS listings, avg(price) AS avg_price, avg(sqft) AS avg_sqft FROM wide
UNION ALL SELECT 'two_states', count(*), avg(price), avg(sqft) FROM wide
          WHERE state IN ('QA', 'ZE') AND price BETWEEN 200000 AND 499999
UNION ALL SELECT 'one_city', count(*), avg(price), avg(sqft) FROM wide WHERE city = 'Drennick' AND price <= 999999
UNION ALL SELECT 'cleared', 0, NULL, NULL
UNION ALL SELECT 'unknown', count(*), avg(price), avg(sqft) FROM wide WHERE state = 'ZZ'
"""

AXIS_RANGES = f"""
WITH houses AS (SELECT * FROM ({_HOUSES_WITH_NAMES}) WHERE {_IN_BUSIEST_STATES})
SELECT 'sqft' AS measure_name, 2000::BIGINT AS step_size, min(floor(sqft / 2000))::BIGINT AS low_bucket,
       max(floor(sqft / 2000))::BIGINT AS high_bucket FROM houses
UNION ALL SELECT 'price', 5000000, min(floor(price / 5000000))::BIGINT, max(floor(price / 5000000))::BIGINT FROM houses
"""

CITY_TYPE_CROSSTAB = f"SELECT city, count(*) AS listings, {BAND_PERCENTAGES} FROM ({LISTING_WIDE}) GROUP BY city"

DASHBOARD_TOTALS = f"""
SELECT * REPLACE (coalesce(state, 'All') AS state, coalesce(city, 'All') AS city,
                  coalesce(house_type, 'All') AS house_type)
FROM (SELECT lpad(bin(7 - grouping(state, city, house_type)), 3, '0') AS grain, state, city, house_type,
             count(*) AS listings, avg(price) AS avg_price, avg(sqft) AS avg_sqft, min(price) AS lowest_price,
             max(price) AS highest_price
      FROM ({LISTING_WIDE}) GROUP BY CUBE (state, city, house_type))
WHERE listings > 0
"""

DASHBOARD_REFRESH = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({LISTING_WIDE}) WHERE {_IN_BUSIEST_STATES})
SELECT 'total' AS figure, '' AS label, '' AS house_type, count(*)::DOUBLE AS amount FROM kept
UNION ALL SELECT 'avg_price', '', '', avg(price) FROM kept
UNION ALL SELECT 'avg_sqft', '', '', avg(sqft) FROM kept
UNION ALL SELECT 'houses', '', house_type, count(*) FROM kept GROUP BY house_type
UNION ALL SELECT 'share_pct', '', house_type, 100 * count(*) / sum(count(*)) OVER () FROM kept GROUP BY house_type
UNION ALL (SELECT 'top_city', city, '', avg(price) FROM kept GROUP BY city ORDER BY avg(price) DESC, city LIMIT 5)
UNION ALL SELECT 'city_share_pct', city, house_type, 100 * count(*) / sum(count(*)) OVER (PARTITION BY city)
          FROM kept GROUP BY city, house_type
UNION ALL SELECT 'bedroom_price', bedrooms::VARCHAR, '', avg(price) FROM kept WHERE bedrooms NOTNULL GROUP BY bedrooms
UNION ALL SELECT 'bedroom_sqft', bedrooms::VARCHAR, '', avg(sqft) FROM kept WHERE bedrooms NOTNULL GROUP BY bedrooms
"""
