"""Tests for report behaviour that the SQL comparisons do not cover: row order, parameters, rounding and query plans."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rooftree.operators.market import share_label
from rooftree.operators.selection import ALL, Selection
from rooftree.plans import backups, dashboard, market, saved_views
from rooftree.plans.dashboard_sql import LISTING_WIDE
from tests.compare import assert_rows_equal, get_physical_plan, run_sql
from tests.tables import create_df

REPORT_SORT_KEYS = {
    market.averages_by_bedrooms: lambda row: row.bedrooms,
    market.city_type_counts: lambda row: (row.city, -row.houses),
    market.top_cities: lambda row: row.city_rank,
    backups.job_history: lambda row: (-row.run_date, -row.run_time),
    backups.backup_history: lambda row: datetime.max - (row.started_at or datetime.min),
}


@pytest.mark.parametrize("job", REPORT_SORT_KEYS, ids=lambda job: job.__name__)
def test_report_rows_are_sorted(spark, awkward_dir, job):
    sort_keys = [
        REPORT_SORT_KEYS[job](row) for row in job(spark, awkward_dir).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_share_labels_round_half_up(spark):
    cases = {
        (1, 16): "1 houses (6.3%)",
        (23, 2000): "23 houses (1.2%)",
        (3000, 3000): "3000 houses (100.0%)",
    }
    labels_df = create_df(spark, cases, "count bigint, total bigint").select(
        share_label(F.col("count"), F.col("total"))
    )
    assert [row[0] for row in labels_df.collect()] == list(cases.values())


@pytest.mark.parametrize(
    ("selection", "condition"),
    [
        (Selection(), "true"),
        (Selection([ALL, "QA"], ["Cañavrel"]), "city = 'Cañavrel'"),
        (
            Selection(["ZE"], price_range=(100_000, 200_000)),
            "state = 'ZE' AND price BETWEEN 100000 AND 200000",
        ),
        (Selection([]), "false"),
    ],
)
def test_selection_filters_listings_and_dashboard_panels(
    spark, awkward_dir, selection, condition
):
    query = f"SELECT * EXCLUDE (min_price, max_price) FROM ({LISTING_WIDE}) WHERE {condition}"
    expected = run_sql(query, awkward_dir).fetchall()
    assert_rows_equal(
        dashboard.filter_listings(spark, awkward_dir, selection), expected
    )
    panel_rows = dashboard.dashboard_refresh(spark, awkward_dir, selection).collect()
    for figure in ("total", "houses"):
        assert sum(row.amount for row in panel_rows if row.figure == figure) == len(
            expected
        )


def test_selection_rejects_string_instead_of_list():
    with pytest.raises(TypeError):
        Selection("QA")


def test_retention_uses_whole_day_ages_and_exclusive_cutoff(spark, make_dir):
    finish_times = [
        "2024-03-01 12:00",
        "2024-03-01 11:59:59.999999",
        "2024-02-29 12:00:00.000001",
        "2024-02-29 12:00",
    ]
    backup_sets = [
        (i, "db", "I", None, datetime.fromisoformat(finished_at), *[None] * 4)
        for i, finished_at in enumerate(finish_times)
    ]
    expired_df = backups.expired_snapshots(
        spark,
        make_dir(backup_sets=backup_sets),
        as_of="2024-03-11 12:00:00",
        keep_days=10,
    )
    assert_rows_equal(
        expired_df.select("backup_set_id", "age_days"), [(1, 10), (2, 10), (3, 11)]
    )


def test_backup_reports_filter_by_name(spark, awkward_dir):
    for job in (backups.backup_history, backups.running_backups):
        assert_rows_equal(
            job(spark, awkward_dir, "OTHER_db").select("database_name").distinct(),
            [("other_db",)],
        )
    assert backups.job_history(spark, awkward_dir, "another job").isEmpty()


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "ReadSchema: struct<price:double,city_id:bigint>" in get_physical_plan(
        market.top_cities(spark, sample_dir)
    )
    plan = get_physical_plan(saved_views.family_homes(spark, sample_dir))
    assert "GreaterThanOrEqual(price,200000.0)" in plan and "In(state, [QA,ZE])" in plan
    assert "LessThan(bedrooms,10)" in get_physical_plan(
        market.averages_by_bedrooms(spark, sample_dir)
    )
