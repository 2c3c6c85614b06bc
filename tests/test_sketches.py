"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from rooftree.plans import trends
from rooftree.sources.schemas import PROPERTIES, RAW_LISTINGS, STATES
from tests import brute_force
from tests.tables import make_raw_row, read_rows


def read_rows_with_house_id(data_dir: str) -> list[tuple]:
    rows = (
        (brute_force.house_id(row.links), row.scraped_at)
        for row in read_rows(data_dir, RAW_LISTINGS)
    )
    return [row for row in rows if row[0]]


def assert_frequent_houses(spark, data_dir: str) -> None:
    exact_counts = Counter(
        house_id for house_id, _ in read_rows_with_house_id(data_dir)
    )
    actual = trends.approx_frequent_houses(spark, data_dir).collect()
    total = exact_counts.total()
    assert {
        house_id for house_id, count in exact_counts.items() if count >= 0.005 * total
    } <= {row.house_id for row in actual}
    for house_id, estimate in actual:
        assert (
            exact_counts[house_id] >= 0.0045 * total
            and abs(estimate - exact_counts[house_id]) <= 0.0005 * total
        )


def test_frequent_houses(spark, data_dir):
    assert_frequent_houses(spark, data_dir)


def test_frequent_houses_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, make_dir
):
    house_ids = [*["at"] * 500, *["below"] * 449, *["hot"] * 33_000]
    house_ids += range(100_000 - len(house_ids))
    assert_frequent_houses(
        spark,
        make_dir(
            raw_listings=[
                make_raw_row(seq, house_id) for seq, house_id in enumerate(house_ids)
            ]
        ),
    )


def test_distinct_houses(spark, data_dir):
    ids_by_month = defaultdict(list)
    for house_id, scraped_at in read_rows_with_house_id(data_dir):
        ids_by_month[scraped_at.date().replace(day=1)].append(house_id)
    actual = sorted(trends.approx_distinct_houses(spark, data_dir).collect())
    seen_ids = set()
    assert [row.month_start for row in actual] == sorted(ids_by_month)
    for row in actual:
        house_ids = ids_by_month[row.month_start]
        seen_ids.update(house_ids)
        assert row.raw_rows == len(house_ids)
        for estimate, exact in (
            (row.houses, len(set(house_ids))),
            (row.houses_to_date, len(seen_ids)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_price_quantiles(spark, data_dir):
    state_names = dict(read_rows(data_dir, STATES))
    prices_by_state = defaultdict(list)
    for house in read_rows(data_dir, PROPERTIES):
        if house.state_id in state_names:
            prices_by_state[state_names[house.state_id]].append(house.price)
    actual = trends.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (state, len(prices)) for state, prices in prices_by_state.items()
    )
    for state, house_count, *estimates in actual:
        prices, rank_tolerance = sorted(prices_by_state[state]), 0.01 * house_count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * house_count
                <= max_rank + rank_tolerance
            )
