"""DuckDB reference queries for the cleaning jobs."""


def _parse_int(expr: str) -> str:
    return f"""CASE WHEN trim({expr}, ' ') IN ('', '+', '-') THEN 0
                    WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS INT) END"""


def _substring_after(expr: str, delimiter: str) -> str:
    return f"CASE WHEN contains({expr}, '{delimiter}') THEN substr({expr}, strpos({expr}, '{delimiter}') + {len(delimiter)}) END"


ROWS_WITH_HOUSE_ID = """
SELECT *, nullif(regexp_extract(regexp_extract(links, '(?is)^(.*?)_zpid', 1), '/([^/]*)$', 1), '') AS house_id
FROM raw_listings
"""

STANDARD_FIELDS = f"""
WITH texts AS (
    SELECT * RENAME (price AS raw_price),
           CASE WHEN NOT contains(price, '.') AND NOT contains(price, '--')
                THEN regexp_replace(regexp_replace(price, '[$,+]', '', 'g'), '[Kk]', '000', 'g') END AS price_text,
           {_substring_after("address", ",")} AS after_street, {_substring_after("after_street", ",")} AS after_city,
           lower(details) AS words, strpos(words, ' ba') AS bath_at, strpos(words, 'sqft') AS area_at,
           CASE WHEN bath_at > 1 THEN substr(words, bath_at - 1, 1) END AS bath_text,
           CASE WHEN bath_at > 0 AND area_at > bath_at AND NOT contains(substr(words, bath_at), '--')
                THEN replace(substr(words, bath_at + 3, area_at - bath_at - 3), ',', '') END AS area_text
    FROM ({ROWS_WITH_HOUSE_ID})
)
SELECT ingest_seq, scraped_at, house_id, raw_price, address, details, links, price_text,
       ({_parse_int("price_text")})::BIGINT AS price,
       CASE WHEN address IS NOT NULL THEN split_part(address, ',', 1) END AS street,
       CASE WHEN after_city IS NOT NULL THEN ltrim(split_part(after_street, ',', 1), ' ') END AS city,
       ltrim(left(after_city, 3), ' ') AS state,
       CASE WHEN length(address) >= 5 THEN right(address, 5) END AS zip_code,
       CASE WHEN contains(words, ' bd') AND regexp_full_match(split_part(words, ' ', 1), '[0-9]+')
            THEN try_cast(split_part(words, ' ', 1) AS INT)
            WHEN strpos(words, 'studio') BETWEEN 1 AND bath_at THEN 0 END AS bedrooms,
       {_parse_int("bath_text")} AS bathrooms,
       {_parse_int("area_text")} AS sqft
FROM texts
"""

REPAIRED_FIELDS = rf"""
WITH matched AS (
    SELECT *,
           regexp_extract(address, '(?i)^(.*),\s*([^,]+?)\s*,\s*([a-z]{{2}})\s+(\d{{5}})(?:-\d{{4}})?\s*$',
                          ['street', 'city', 'state', 'zip']) AS found,
           CASE WHEN found['zip'] <> '' THEN found END AS place,
           regexp_extract(price, '(?i)^\s*\$?([\d,]+(?:\.\d+)?)([km]?)\+?\s*$', ['digits', 'unit']) AS amount,
           regexp_replace(replace(amount['digits'], ',', ''), '(\.\d{{6}})\d+', '\1') AS digits,
           CASE lower(amount['unit']) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END AS factor
    FROM ({ROWS_WITH_HOUSE_ID})
)
SELECT ingest_seq, house_id, try_cast(floor(try_cast(digits AS DECIMAL(28, 6)) * factor) AS BIGINT) AS price,
       place.street AS street, place.city AS city, upper(place.state) AS state, place.zip AS zip_code,
       CASE WHEN regexp_matches(details, '(?i)^\s*\d+ bd') THEN try_cast(regexp_extract(details, '\d+') AS INT)
            WHEN lower(details) LIKE '%studio% ba%' THEN 0 END AS bedrooms,
       nullif(try_cast(regexp_extract(details, '(?i)(\d+(?:\.\d+)?) ba', 1) AS DOUBLE), 'inf') AS bathrooms,
       try_cast(replace(regexp_extract(details, '(?i) ba\s*([\d,]+)\s*sqft', 1), ',', '') AS INT) AS sqft
FROM matched
"""

IS_COMPLETE = "COLUMNS('^(house_id|price|street|city|state|zip_code|bedrooms|bathrooms|sqft)$') IS NOT NULL"
_CLEAN_COLUMNS = "house_id, ingest_seq, price, street, city, state, zip_code, bedrooms, bathrooms, sqft"


def _deduplicated_complete_rows(fields_query: str) -> str:
    return f"""
    SELECT * FROM (SELECT * FROM ({fields_query}) QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY ingest_seq) = 1)
    WHERE {IS_COMPLETE}
    """


DATED_CLEAN_LISTINGS = _deduplicated_complete_rows(STANDARD_FIELDS)
CLEAN_LISTINGS = f"SELECT {_CLEAN_COLUMNS} FROM ({DATED_CLEAN_LISTINGS})"
CLEAN_LISTINGS_REPAIRED = (
    f"SELECT {_CLEAN_COLUMNS} FROM ({_deduplicated_complete_rows(REPAIRED_FIELDS)})"
)

PARSE_HOUSE_ID = f"SELECT ingest_seq, house_id FROM ({ROWS_WITH_HOUSE_ID})"
PARSE_ADDRESS = (
    f"SELECT ingest_seq, street, city, state, zip_code FROM ({STANDARD_FIELDS})"
)
PARSE_DETAILS = f"SELECT ingest_seq, bedrooms, bathrooms, sqft FROM ({STANDARD_FIELDS})"
PARSE_PRICE = f"SELECT ingest_seq, price_text, price FROM ({STANDARD_FIELDS})"

DEDUPLICATE_LISTINGS = f"""
SELECT ingest_seq, house_id, price, address, details, links, scraped_at FROM ({ROWS_WITH_HOUSE_ID})
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY ingest_seq) = 1
"""

_CLASSIFIED_ROWS = f"""
SELECT *, CASE WHEN house_id IS NULL THEN 'no_house_id'
               WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY house_id) THEN 'duplicate'
               WHEN price IS NULL THEN 'bad_price'
               WHEN street || city || state || zip_code IS NULL THEN 'bad_address'
               WHEN bedrooms IS NULL OR bathrooms IS NULL OR sqft IS NULL THEN 'bad_details'
               WHEN NOT EXISTS (SELECT 1 FROM model_house_types WHERE price BETWEEN min_price AND max_price)
               THEN 'no_band' END AS reason
FROM (SELECT *, count(*) AS deliveries FROM ({STANDARD_FIELDS}) GROUP BY ALL)
"""

REJECTED_LISTINGS = f"""
SELECT ingest_seq, house_id, raw_price AS price, address, details, links, reason
FROM ({_CLASSIFIED_ROWS}) WHERE reason IS NOT NULL
"""

LOAD_RECONCILIATION = f"""
SELECT scraped_at::DATE AS scrape_day, sum(deliveries)::BIGINT AS raw_rows, sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) FILTER (WHERE reason = 'no_house_id') AS no_house_id,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE reason LIKE 'bad%') AS incomplete,
       count(*) FILTER (WHERE reason = 'no_band') AS no_band,
       count(*) FILTER (WHERE reason IS NULL AND known) AS known_houses,
       count(*) FILTER (WHERE reason IS NULL AND NOT known) AS new_houses
FROM (SELECT *, house_id IN (SELECT house_id FROM model_properties) AS known FROM ({_CLASSIFIED_ROWS})) GROUP BY 1
"""

_FIELD_DIFF_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name,
           count(*) FILTER (WHERE o.{name} = r.{name}) AS agree,
           count(*) FILTER (WHERE o.{name} <> r.{name}) AS disagree,
           count(o.{name}) FILTER (WHERE r.{name} IS NULL) AS only_original,
           count(r.{name}) FILTER (WHERE o.{name} IS NULL) AS only_repaired,
           count(*) FILTER (WHERE o.{name} IS NULL AND r.{name} IS NULL) AS neither
    FROM original o JOIN repaired r USING (ingest_seq)
    """
    for name in (
        "price",
        "street",
        "city",
        "state",
        "zip_code",
        "bedrooms",
        "bathrooms",
        "sqft",
    )
)

PARSER_DIFFERENCES = f"""
WITH original AS MATERIALIZED ({STANDARD_FIELDS}), repaired AS MATERIALIZED (SELECT DISTINCT * FROM ({REPAIRED_FIELDS}))
{_FIELD_DIFF_COUNTS}
"""
