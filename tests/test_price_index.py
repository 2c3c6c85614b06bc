"""Tests for the repeat-listing price index, which compares asking prices of the same house over time."""

from collections import defaultdict
from datetime import date
from itertools import pairwise
from math import exp, log

import numpy as np

from rooftree.plans.trends import repeat_listing_index
from rooftree.plans.trends_sql import MONTHLY_ASKING_PRICES
from tests.compare import assert_rows_equal, run_sql
from tests.tables import make_raw_row


def test_index_is_unaffected_by_listing_mix(spark, make_dir):
    asking_prices = [
        ("cheap", "$100", 1),
        ("cheap", "$110", 2),
        ("dear", "$5,000,000", 2),
        ("dear", "$--", 3),
        ("dear", "$10,000,000", 4),
        ("once", "$9", 3),
        ("apart", "$1", 7),
        ("apart", "$2", 8),
    ]
    raw_rows = [
        make_raw_row(seq, house_id, price, at=f"2024-0{month}-09")
        for seq, (house_id, price, month) in enumerate(asking_prices)
    ]
    expected = {1: (100.0, 1), 2: (110.0, 2), 4: (220.0, 1), 7: (None, 1), 8: (None, 1)}
    index_df = repeat_listing_index(spark, make_dir(raw_listings=raw_rows * 2))
    assert_rows_equal(
        index_df,
        [(date(2024, month, 1), *values) for month, values in expected.items()],
    )


def test_index_matches_least_squares_over_all_pairs(spark, awkward_dir):
    price_histories = defaultdict(list)
    for house_id, _, _, month, price in run_sql(
        MONTHLY_ASKING_PRICES, awkward_dir
    ).fetchall():
        price_histories[house_id].append((month, price))
    pairs = [
        pair
        for history in price_histories.values()
        for pair in pairwise(sorted(history))
    ]
    months = sorted({month for pair in pairs for month, _ in pair})
    design_matrix = np.array(
        [
            [(month == new[0]) - (month == old[0]) for month in months]
            for old, new in pairs
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(
            design_matrix[:, 1:], [log(new[1] / old[1]) for old, new in pairs]
        )[0],
    ]
    expected = zip(
        months,
        (100 * exp(log_level) for log_level in log_levels),
        abs(design_matrix).sum(axis=0).tolist(),
    )
    assert_rows_equal(repeat_listing_index(spark, awkward_dir), expected)


def test_index_is_empty_without_repeat_listings(spark, empty_dir):
    assert repeat_listing_index(spark, empty_dir).isEmpty()
