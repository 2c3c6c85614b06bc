"""DuckDB SQL equivalents of the market report jobs."""

BAND_PERCENTAGES = """
100 * avg((house_type = 'Entry-level House')::INT) AS entry_level,
100 * avg((house_type = 'Mid-tier House')::INT) AS mid_tier,
100 * avg((house_type = 'Upper Mid-tier House')::INT) AS upper_mid_tier,
100 * avg((house_type = 'Luxury House')::INT) AS luxury,
100 * avg((house_type = 'Ultra-Luxury House')::INT) AS ultra_luxury,
100 * avg((house_type = 'Super-Luxury House')::INT) AS super_luxury
"""

_WITH_CITY_AND_BAND = "model_properties JOIN model_cities USING (city_id) JOIN model_house_types USING (house_type_id)"

MARKET_AVERAGES = "SELECT count(*) AS houses, avg(price) AS avg_price, avg(sqft) AS avg_sqft FROM model_properties"

TOP_CITIES = """
SELECT row_number() OVER (ORDER BY avg(price) DESC, city)::INT AS city_rank, city, avg(price) AS avg_price,
       avg(price) / 1000000 AS avg_price_millions
FROM model_properties JOIN model_cities USING (city_id) GROUP BY city ORDER BY city_rank LIMIT 5
"""

AVERAGE_PRICE_BY_CITY = """
SELECT state, city, count(*) AS houses, avg(price) AS avg_price,
       row_number() OVER (PARTITION BY state ORDER BY avg(price) DESC, city)::INT AS rank_in_state
FROM model_properties JOIN model_cities c USING (city_id) JOIN model_states s ON c.state_id = s.state_id
GROUP BY state, city
"""

HOUSE_TYPE_SHARE = """
WITH counted AS (
    SELECT house_type, count(*) AS houses, (sum(count(*)) OVER ())::BIGINT AS total_houses
    FROM model_properties JOIN model_house_types USING (house_type_id) GROUP BY house_type
)
SELECT house_type, row_number() OVER (ORDER BY houses, house_type)::INT AS slice_no, houses, total_houses,
       100 * houses / total_houses AS share_pct,
       houses || ' houses (' || ((10000 * houses // total_houses + 5) // 10 * 0.1) || '%)' AS label
FROM counted
"""

AVERAGES_BY_BEDROOMS = """
SELECT bedrooms, count(*) AS listings, avg(price) AS avg_price, avg(sqft) AS avg_sqft
FROM model_properties JOIN model_details USING (house_id) WHERE bedrooms < 10 GROUP BY bedrooms ORDER BY bedrooms
"""

CITY_TYPE_COUNTS = f"""
SELECT city, house_type, count(*) AS houses, 100 * count(*) / sum(count(*)) OVER (PARTITION BY city) AS share_pct
FROM {_WITH_CITY_AND_BAND} GROUP BY city, house_type ORDER BY city, houses DESC
"""

TYPE_PRESENCE_MATRIX = f"""
SELECT city, {BAND_PERCENTAGES} FROM (SELECT DISTINCT city, house_type FROM {_WITH_CITY_AND_BAND}) GROUP BY city
"""

MARKET_REPORT = f"""
WITH bands AS ({HOUSE_TYPE_SHARE}), overall AS ({MARKET_AVERAGES}), rooms AS ({AVERAGES_BY_BEDROOMS})
SELECT 'houses' AS figure, '' AS label, house_type, houses::DOUBLE AS amount FROM bands
UNION ALL SELECT 'share_pct', '', house_type, share_pct FROM bands
UNION ALL SELECT 'avg_price', '', '', avg_price FROM overall
UNION ALL SELECT 'avg_sqft', '', '', avg_sqft FROM overall
UNION ALL SELECT 'top_city', city, '', avg_price FROM ({TOP_CITIES})
UNION ALL SELECT 'bedroom_price', bedrooms::VARCHAR, '', avg_price FROM rooms
UNION ALL SELECT 'bedroom_sqft', bedrooms::VARCHAR, '', avg_sqft FROM rooms
UNION ALL SELECT 'city_houses', city, house_type, houses FROM ({CITY_TYPE_COUNTS})
"""
