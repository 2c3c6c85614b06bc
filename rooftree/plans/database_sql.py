"""DuckDB SQL equivalent of the database job."""

DATABASE_ROUND_TRIP = (
    "SELECT ingest_seq, price, address, details, links FROM raw_listings"
)
