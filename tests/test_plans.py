"""Tests for the physical plans of jobs, including their intermediate writes."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rooftree.operators import joins
from rooftree.operators.selection import Selection
from rooftree.plans import (
    cleaning,
    crawl,
    dashboard,
    loading,
    maps,
    security,
    valuation,
)
from rooftree.sources.schemas import LATEST_PRICES, PROPERTIES, RAW_LISTINGS
from rooftree.sources.warehouse import Warehouse
from rooftree.streaming import sinks
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_broadcast_unasked(with_settings):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test, keyed by output path."""
    plans_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        plans_by_path[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans_by_path


def get_write_plan(plans_by_path: dict[str, str], path_fragment: str) -> str:
    return [plan for path, plan in plans_by_path.items() if path_fragment in path][-1]


def is_filtered_before_shuffle(plan: str, scan_pattern: str) -> bool:
    """Return whether every scan matching the pattern feeds a broadcast semi or anti join within its own stage."""
    stages = [
        plan[: match.start()].rpartition("Exchange")[2]
        for match in re.finditer(f"FileScan.*{scan_pattern}", plan)
    ]
    return bool(stages) and all(
        re.search("BroadcastHashJoin.*Left(Semi|Anti)", stage) for stage in stages
    )


@pytest.mark.parametrize(
    "job", [dashboard.filter_listings, maps.dashboard_map], ids=lambda job: job.__name__
)
def test_narrow_selection_filters_room_counts_before_shuffle(
    spark, sample_dir, monkeypatch, job
):
    selection = Selection(cities=["Drennick"])
    expected = job(spark, sample_dir, selection).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    filtered_df = job(spark, sample_dir, selection)
    assert is_filtered_before_shuffle(get_physical_plan(filtered_df), "model_details")
    assert expected and sorted(filtered_df.collect(), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("max_keys", [1000, 0])
def test_small_location_filters_are_pushed_down_to_properties_scan(
    spark, sample_dir, monkeypatch, max_keys
):
    selection = Selection(["QA", "ZE", "XO"], ["Drennick", "Port Velmora"])
    expected = dashboard.filter_listings(spark, sample_dir, selection).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", max_keys)
    filtered_df = dashboard.filter_listings(spark, sample_dir, selection)
    pushed_filters = re.search(
        rf"FileScan.*{PROPERTIES}.*PushedFilters: (.*)", get_physical_plan(filtered_df)
    )[1]
    assert expected and ("In(state_id" in pushed_filters) == (
        "In(city_id" in pushed_filters
    ) == bool(max_keys)
    assert_rows_equal(filtered_df, expected)
    assert (
        dashboard.filter_listings(spark, sample_dir, Selection(states=[])).collect()
        == []
    )


def test_properties_are_written_sorted_by_state_and_city(spark, sample_dir, out):
    properties_df = Warehouse(spark, sample_dir).read(PROPERTIES).dropna().coalesce(1)
    locations = (
        out.replace(PROPERTIES, properties_df).select("state_id", "city_id").collect()
    )
    assert locations == sorted(properties_df.select("state_id", "city_id").collect())


def test_permission_report_filters_grants_by_principal_before_shuffle(
    spark, sample_dir, monkeypatch
):
    expected = security.permission_report(spark, sample_dir).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    report_df = security.permission_report(spark, sample_dir)
    assert is_filtered_before_shuffle(get_physical_plan(report_df), "permissions#")
    assert expected and sorted(report_df.collect()) == sorted(expected)


def test_load_model_anti_joins_existing_properties_once(spark, small_dir, written):
    loading.load_model(spark, small_dir)
    anti_join_plans = [
        plan
        for plan in written.values()
        if "LeftAnti" in plan and "model_details" not in plan
    ]
    assert sum("model_properties" in plan for plan in anti_join_plans) == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|Python", "".join(written.values())
    )


def test_cleaning_writes_raw_text_columns_once(spark, small_dir, written):
    cleaning.clean_listings(spark, small_dir)
    assert sum("links#" in plan for plan in written.values()) == 1


def test_pages_after_refused_fetch_are_filtered_before_parsing(
    spark, small_dir, written
):
    crawl.crawl_search_pages(spark, small_dir)
    downstream_plan, upstream_plan = get_write_plan(written, "raw_cards").split(
        "ArrowEvalPython"
    )
    assert "Join" not in downstream_plan and "BroadcastHashJoin" in upstream_plan


def test_audited_statements_are_shuffled_once(spark, small_dir, written):
    security.capture_audit(spark, small_dir)
    assert get_write_plan(written, "/audit").count("Exchange") == 1


def test_price_estimates_join_room_counts_once(spark, small_dir, written):
    valuation.estimate_prices(spark, small_dir)
    assert "model_details" not in get_write_plan(written, "price_estimates")


def test_small_upsert_filters_existing_prices_before_shuffle(
    spark, small_dir, out, written
):
    out.create(LATEST_PRICES)
    for batch_name in ("first", "second"):
        sinks.upsert_latest_prices(
            out, Warehouse(spark, small_dir).read(RAW_LISTINGS), batch_name
        )
    assert is_filtered_before_shuffle(
        get_write_plan(written, f"{LATEST_PRICES}.parquet"), f"{LATEST_PRICES}.parquet"
    )
