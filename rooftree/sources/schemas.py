"""Table names and explicit schemas. Explicit schemas let jobs skip schema inference from Parquet footers."""

FETCH_LOG = "fetch_log"
PAGES = "pages"
RAW_LISTINGS = "raw_listings"
RAW_CARDS = "raw_cards"
STATES = "model_states"
CITIES = "model_cities"
HOUSE_TYPES = "model_house_types"
PROPERTIES = "model_properties"
DETAILS = "model_details"
GAZETTEER = "gazetteer"
BACKUP_SETS = "backup_sets"
JOB_RUNS = "job_runs"
SECURITY_LOG = "security_log"
ACTIVITY_LOG = "activity_log"
UNBANDED_HOUSES = "unbanded_houses"
LATEST_PRICES = "latest_prices"
COUNTED_SIGHTINGS = "counted_sightings"
BAND_MIX = "band_mix"
FRESH_LISTINGS = "fresh_listings"
LATE_LISTINGS = "late_listings"
NEWEST_DAYS = "newest_days"

# In dependency order: parent tables before child tables.
MODEL_TABLES = (STATES, CITIES, HOUSE_TYPES, PROPERTIES, DETAILS)

# Sort order within each data file, so that filters on these columns can skip most row groups and pages.
TABLE_SORT_COLUMNS = {PROPERTIES: ("state_id", "city_id")}

_RAW_COLUMNS = "ingest_seq bigint, price string, address string, details string, links string, scraped_at timestamp_ntz"

SCHEMAS = {
    FETCH_LOG: (
        "fetch_id bigint, crawl_id bigint, url_template string, page int, url string, status int, "
        "fetched_at timestamp_ntz, html string"
    ),
    PAGES: "page_id bigint, url string, html string",
    RAW_LISTINGS: _RAW_COLUMNS,
    RAW_CARDS: (
        "fetch_id bigint, card_no int, price string, address string, details string, links string, "
        "scraped_at timestamp_ntz"
    ),
    STATES: "state_id bigint, state string",
    CITIES: "city_id bigint, city string, state_id bigint",
    HOUSE_TYPES: "house_type_id bigint, house_type string, min_price double, max_price double",
    PROPERTIES: (
        "house_id string, price double, sqft double, state_id bigint, city_id bigint, house_type_id bigint, "
        "street string"
    ),
    DETAILS: "house_id string, bedrooms int, bathrooms int",
    GAZETTEER: "entry_id bigint, full_address string, latitude double, longitude double",
    BACKUP_SETS: (
        "backup_set_id bigint, database_name string, type_code string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, file_position int, set_name string, description string, devices array<string>"
    ),
    JOB_RUNS: (
        "run_id bigint, job_id bigint, job_name string, run_date int, run_time int, run_status int, message string"
    ),
    SECURITY_LOG: (
        "seq bigint, issued_at timestamp_ntz, action_name string, principal_id bigint, principal_name string, "
        "type_desc string, role_id bigint, securable string, permissions array<string>"
    ),
    ACTIVITY_LOG: (
        "request_id bigint, logged_at timestamp_ntz, session_id bigint, principal_id bigint, database_name string, "
        "command string, securable string, statement_text string, "
        "progress struct<start_time: timestamp_ntz, percent_complete: double, "
        "estimated_completion_time: bigint, total_elapsed_time: bigint>"
    ),
    UNBANDED_HOUSES: (
        "house_id string, price bigint, street string, city string, state string, bedrooms int, bathrooms int, "
        "sqft int, reason string"
    ),
    LATEST_PRICES: (
        "house_id string, price bigint, ingest_seq bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz"
    ),
    FRESH_LISTINGS: f"house_id string, {_RAW_COLUMNS}",
    LATE_LISTINGS: f"house_id string, {_RAW_COLUMNS}",
    NEWEST_DAYS: "newest_day date",
    COUNTED_SIGHTINGS: "ingest_seq bigint, week_start date, house_type string, price bigint",
    BAND_MIX: (
        "week_start date, house_type string, sightings bigint, avg_price double, price_sum double, last_batch string"
    ),
}
