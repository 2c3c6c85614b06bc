"""Tests for listing cleaning and its output tables."""

from rooftree.operators.cleaning import clean, deduplicate
from rooftree.plans import cleaning
from rooftree.sources.schemas import RAW_LISTINGS
from rooftree.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import make_raw_row, read_rows


def test_clean_rows_match_brute_force(spark, data_dir):
    result_df = clean(Warehouse(spark, data_dir).read(RAW_LISTINGS)).select(
        *brute_force.Listing._fields
    )
    assert_rows_equal(
        result_df, brute_force.clean_raw_listings(read_rows(data_dir, RAW_LISTINGS))
    )


def test_dropped_rows_are_quarantined_and_rerun_is_idempotent(spark, make_dir, out):
    raw_rows = [
        *[make_raw_row(1, "sound")] * 2,
        *[make_raw_row(2, "sound", price="$1")] * 2,
        make_raw_row(3, None),
        make_raw_row(4, "spoilt", price="$--", address="N/A"),
        make_raw_row(5, "spoilt"),
        make_raw_row(6, "nowhere", address="N/A", details=None),
        make_raw_row(7, "lot", details="5,000 sqft lot"),
    ]
    input_dir = make_dir(raw_listings=raw_rows)
    drop_reasons = {
        2: "duplicate",
        3: "no_house_id",
        4: "bad_price",
        5: "duplicate",
        6: "bad_address",
        7: "bad_details",
    }
    for _ in range(2):
        cleaning.clean_listings(spark, input_dir, out.root)
        expected_row = (
            "sound",
            1,
            300_000,
            "1 Elm St",
            "Ashby",
            "QA",
            "12345",
            3,
            2,
            1500,
        )
        assert_rows_equal(out.read(cleaning.CLEAN_LISTINGS), [expected_row])
        dropped_df = out.read(cleaning.DROPPED_LISTINGS).drop("house_id", "typed")
        assert_rows_equal(
            dropped_df,
            {
                (*row[:5], drop_reasons[row[0]])
                for row in raw_rows
                if row[0] in drop_reasons
            },
        )


def test_deduplicate_is_idempotent(spark, awkward_dir):
    deduplicated_df = deduplicate(Warehouse(spark, awkward_dir).read(RAW_LISTINGS))
    assert_rows_equal(deduplicate(deduplicated_df.repartition(5)), deduplicated_df)


def test_filters_do_not_reparse_text_columns(spark, sample_dir):
    plan = get_physical_plan(clean(Warehouse(spark, sample_dir).read(RAW_LISTINGS)))
    assert plan.count("Exchange") == 1
    assert not [
        line for line in plan.splitlines() if "Filter" in line and "regexp" in line
    ]
