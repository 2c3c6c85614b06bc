"""Tests that salted jobs return the same rows when every repeated key counts as hot and broadcast joins are disabled."""

import pytest

from rooftree.cli import discover_jobs
from rooftree.operators import bands, joins
from tests.compare import assert_rows_equal

JOBS = (
    "triage_fetches",
    "crawl_yield",
    "crawl_detail_pages",
    "listing_wide",
    "filter_listings",
    "permission_report",
    "capture_audit",
    "geocode_properties",
    "price_factor_correlations",
    "inherited_permissions",
    "rejected_listings",
    "merge_latest_prices",
)


@pytest.mark.parametrize("name", JOBS)
def test_large_table_code_paths_return_same_results(
    spark, awkward_dir, with_settings, monkeypatch, name
):
    job = discover_jobs()[name]
    expected = job(spark, awkward_dir).collect()
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    overrides = {
        "HOT_KEY_ROWS": 2,
        "SAMPLE_FRACTION": 1.0,
        "MIN_SAMPLED_BYTES": 0,
        "MAX_BROADCAST_BYTES": 0,
    }
    for constant_name, value in overrides.items():
        monkeypatch.setattr(joins, constant_name, value)
    monkeypatch.setattr(bands, "MAX_INLINE_BANDS", 1)
    assert_rows_equal(job(spark, awkward_dir), expected)
