"""DuckDB SQL equivalents of the map jobs."""

from rooftree.plans.dashboard_sql import HOUSES_IN_BUSIEST_STATES


def _normalise_address(address: str) -> str:
    return f"trim(regexp_replace(lower({address}), ' +', ' ', 'g'), ' ')"


GEOCODE_PROPERTIES = f"""
WITH houses AS (
    SELECT house_id, street, city, state, price, sqft, street || ', ' || city || ', ' || state AS full_address
    FROM model_properties JOIN model_cities c USING (city_id) JOIN model_states s ON c.state_id = s.state_id
)
SELECT h.*, latitude, longitude
FROM houses h LEFT JOIN (SELECT * FROM gazetteer WHERE latitude + longitude IS NOT NULL) g
     ON {_normalise_address("h.full_address")} = {_normalise_address("g.full_address")}
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY entry_id) = 1
"""

EXPORT_MAP = f"""
SELECT house_id, full_address, latitude, longitude, price, sqft FROM ({GEOCODE_PROPERTIES}) WHERE latitude IS NOT NULL
"""

DASHBOARD_MAP = f"""
SELECT house_id, full_address, latitude, longitude, price, sqft, bedrooms, bathrooms
FROM ({GEOCODE_PROPERTIES}) LEFT JOIN model_details USING (house_id)
WHERE latitude IS NOT NULL AND house_id IN ({HOUSES_IN_BUSIEST_STATES})
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY bedrooms DESC, bathrooms DESC) = 1
"""

MAP_CENTER = f"""
SELECT count(*) AS houses, count(latitude) AS located, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ({GEOCODE_PROPERTIES})
"""

MAP_GRID_CELLS = f"""
SELECT floor(m.latitude * 8)::BIGINT AS cell_row, floor(m.longitude * 8)::BIGINT AS cell_col, count(*) AS houses,
       avg(m.latitude) AS latitude, avg(m.longitude) AS longitude, avg(price) AS avg_price, avg(sqft) AS avg_sqft
FROM ({EXPORT_MAP}) m GROUP BY 1, 2
"""

COMPARABLE_HOUSES = f"""
WITH houses AS (SELECT *, radians(latitude) AS lat, radians(longitude) AS lon FROM ({EXPORT_MAP})
                WHERE price > 0 AND sqft > 0),
nearest AS (
    SELECT a.house_id, b.house_id AS other_id, b.price / b.sqft AS rate,
           round(2 * 6371000 * asin(sqrt(least(1, greatest(0,
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))))) AS metres
    FROM houses a JOIN houses b ON a.house_id <> b.house_id AND b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE metres <= 2000 QUALIFY row_number() OVER (PARTITION BY a.house_id ORDER BY metres, other_id) <= 5
),
valued AS (
    SELECT house_id, list(other_id ORDER BY metres, other_id) AS ids, median(rate) AS rate FROM nearest GROUP BY 1
)
SELECT house_id, price, sqft, coalesce(ids, []) AS comparable_ids, sqft * rate AS comparable_price
FROM houses LEFT JOIN valued USING (house_id)
"""
