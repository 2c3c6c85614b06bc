"""Saved views: jobs with preset filters and dates. The underlying jobs default to no filter and the current time."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.selection import ALL, Selection
from rooftree.plans import backups, dashboard, maps, security

FULL_PRICE_RANGE = (0, 99_000_000)
BUSIEST_STATES = Selection(["QA", "ZE", "XO"], [ALL], (100_000, 20_000_000))
FAMILY_HOMES = Selection(
    ["QA", "ZE"], ["Port Velmora", "Drennick", "Cañavrel"], (200_000, 999_999)
)
GAUGE_VIEWS = {
    "default": Selection([ALL], [ALL], FULL_PRICE_RANGE),
    "two_states": Selection(["QA", "ZE"], [ALL], (200_000, 499_999)),
    "one_city": Selection([ALL, "XO"], ["Drennick"], (0, 999_999)),
    "cleared": Selection([], [ALL], FULL_PRICE_RANGE),
    "unknown": Selection(["ZZ"], [ALL], FULL_PRICE_RANGE),
}
SLIDER_VIEWS = {
    "default": Selection([ALL], [ALL]),
    "cleared": Selection([], []),
    "one_state": Selection(["ZE"], []),
    "one_city": Selection([ALL, "XO"], ["Drennick"]),
    "unknown": Selection(["ZZ"], [ALL]),
}
CITY_LISTS = {
    "cities_all": [ALL, "XO"],
    "cities_chosen": ["QA", "ZE"],
    "cities_cleared": [],
}
YEAR_END = "2025-01-01"


def family_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard listings for mid-priced houses in three cities."""
    return dashboard.filter_listings(spark, data_dir, FAMILY_HOMES)


def place_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state filter options, and the city filter options for each saved state selection."""
    return dashboard.filter_options(spark, data_dir, CITY_LISTS)


def slider_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price slider bounds for each saved location selection."""
    return dashboard.price_bounds(spark, data_dir, SLIDER_VIEWS)


def gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gauge metrics for each saved selection."""
    return dashboard.dashboard_gauges(spark, data_dir, GAUGE_VIEWS)


def busiest_states_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart axis ranges for the three busiest states."""
    return dashboard.axis_ranges(spark, data_dir, BUSIEST_STATES)


def busiest_states_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard panels for the three busiest states."""
    return dashboard.dashboard_refresh(spark, data_dir, BUSIEST_STATES)


def busiest_states_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map markers for the three busiest states."""
    return maps.dashboard_map(spark, data_dir, BUSIEST_STATES)


def backups_expired_at_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server's differential backups that were past their retention when the year closed."""
    return backups.expired_snapshots(spark, data_dir, as_of=YEAR_END)


def grants_unused_at_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grants that were unused as of year end."""
    return security.unused_grants(spark, data_dir, as_of=YEAR_END)
