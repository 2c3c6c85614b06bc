"""DuckDB SQL equivalents of the valuation jobs that have a closed-form solution."""

from rooftree.plans.cleaning_sql import DATED_CLEAN_LISTINGS
from rooftree.plans.loading_sql import normalize_name

_CORRELATIONS = ", ".join(
    f"CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT {name}) > 1 THEN corr(price, {name}) END AS corr_{name}"
    for name in ("sqft", "bedrooms", "bathrooms")
)

PRICE_FACTOR_CORRELATIONS = f"""
SELECT state, count(*) AS listings, {_CORRELATIONS}
FROM model_properties JOIN model_states USING (state_id) JOIN model_details USING (house_id) GROUP BY state
"""

FORECAST_STATE_PRICES = f"""
WITH means AS (
    SELECT {normalize_name("state")} AS state_key, 12 * year(scraped_at) + month(scraped_at) AS x,
           avg(ln(price / sqft)) AS y
    FROM ({DATED_CLEAN_LISTINGS}) WHERE price > 0 AND sqft > 0 GROUP BY ALL
), lines AS (
    SELECT state_key, avg(x) AS mean_x, avg(y) AS mean_y, covar_pop(x, y) / var_pop(x) AS slope, count(*)::INT AS months
    FROM means GROUP BY state_key HAVING count(*) >= 6
)
SELECT state_key, make_date((x - 1) // 12, (x - 1) % 12 + 1, 1) AS month_start,
       exp(mean_y + slope * (x - mean_x)) AS price_per_sqft, months AS months_fitted
FROM (SELECT *, (SELECT max(x) FROM means) + unnest([1, 2, 3]) AS x FROM lines)
"""
