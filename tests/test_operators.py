"""Tests for the generic operators, using brute-force references and skewed data (one key holds a third of the rows)."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from rooftree.operators import differences, joins
from rooftree.operators.bands import (
    MAX_INLINE_BANDS,
    create_standard_bands,
    with_price_band,
)
from rooftree.operators.joins import find_hot_keys, skew_join, filter_new_rows
from rooftree.operators.ordered import (
    as_of_join,
    assign_ids,
    describe_integers,
    with_row_number,
    detect_value_changes,
)
from rooftree.operators.rows import conform_to_schema, create_literal_df, update_where
from rooftree.plans.dashboard import listing_wide
from rooftree.sources.schemas import HOUSE_TYPES, SCHEMAS
from tests.compare import assert_rows_equal, assert_scalable_plan, get_physical_plan
from tests.tables import create_df

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    start = datetime(1969, 12, 31, 20)
    return [
        (
            rng.choice("aaabcdefg"),
            start + timedelta(minutes=20 * rng.randrange(40)),
            seq,
            rng.randrange(3),
        )
        for seq in rng.sample(range(count), count)
    ]


def max_join_partition_share(joined_df) -> float:
    """Return the fraction of rows in the largest partition. Reading ``value`` keeps Spark from optimising the join away."""
    partition_stats_df = (
        joined_df.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.count("*"), F.max("value"))
    )
    sizes = [row[1] for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a fact table with a third of its rows on one key, and a unique-key lookup table whose keys partly overlap."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 7).otherwise(id_col % 5000)
    fact_df = spark.range(300_000, numPartitions=32).select(key.alias("key"))
    lookup_df = (
        spark.range(4, 12_000)
        .groupBy(F.floor(id_col / 2).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    return fact_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_plain_join_and_reduces_skew(skewed, with_settings, how):
    with_settings(SHUFFLE_JOIN_CONF)
    fact_df, lookup_df = skewed
    hot_keys = find_hot_keys(fact_df, ["key"])
    assert hot_keys == ["7"]
    salted_df = skew_join(fact_df, lookup_df, ["key"], how, hot_keys)
    plain_df = fact_df.join(lookup_df, "key", how)
    assert_rows_equal(
        salted_df.groupBy("key", "value").count(),
        plain_df.groupBy("key", "value").count(),
    )
    assert (
        max_join_partition_share(salted_df)
        < 0.25
        < 1 / 3
        < max_join_partition_share(plain_df)
    )


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(
            spark.range(3),
            spark.range(3).select(F.col("id").cast("int")),
            ["id"],
            "left",
        )


def test_unsalted_join_lets_aqe_split_skewed_partition(skewed, with_settings):
    with_settings(
        SHUFFLE_JOIN_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df, lookup_df = skewed
    totals_df = skew_join(
        fact_df.withColumn("noise", F.rand(1)), lookup_df, ["key"], "left"
    ).agg(F.sum("noise"), F.sum("value"))
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_broadcasts_only_tables_within_size_limit(
    spark, awkward_dir, with_settings, monkeypatch
):
    with_settings(SHUFFLE_JOIN_CONF)
    broadcast_df = listing_wide(spark, awkward_dir)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = listing_wide(spark, awkward_dir)
    assert [
        get_physical_plan(df).count("BroadcastHashJoin")
        for df in (broadcast_df, shuffled_df)
    ] == [3, 0]
    assert_rows_equal(broadcast_df, shuffled_df)


def test_small_batch_prefilters_large_table_with_semi_join(spark):
    existing_df = spark.range(5_000_000).select(F.nullif("id", F.lit(3)).alias("id"))
    new_df = filter_new_rows(spark.range(-2, 5), existing_df, ["id"])
    assert "LeftSemi, BuildRight" in get_physical_plan(new_df)
    assert_rows_equal(new_df, [(-2,), (-1,), (3,)])
    assert "LeftSemi" not in get_physical_plan(
        filter_new_rows(spark.range(6_000_000), existing_df, ["id"])
    )


def test_detect_value_changes(spark):
    rows = generate_timestamped_rows(1, 900)
    last_values = {}
    expected = []
    for key, time, seq, value in sorted(rows):
        if last_values.get(key, value) != value:
            expected.append((key, time, seq, value, last_values[key]))
        last_values[key] = value
    observations_df = create_df(
        spark, rows, "key string, at timestamp_ntz, seq int, value int"
    )
    assert_rows_equal(
        detect_value_changes(observations_df, ["key"], ["at", "seq"], "value"), expected
    )


def test_as_of_join(spark):
    null_key_row = (None, datetime(1970, 1, 1), -1, 0)
    probes = [*generate_timestamped_rows(2, 400), null_key_row]
    events = [*generate_timestamped_rows(3, 60), null_key_row]

    def find_latest_event(key: str | None, time: datetime) -> tuple:
        return max(
            (
                event[1:]
                for event in events
                if key and event[0] == key and event[1] <= time
            ),
            default=[None] * 3,
        )

    joined_df = as_of_join(
        create_df(spark, probes, "key string, at timestamp_ntz, id int, other int"),
        create_df(spark, events, "key string, since timestamp_ntz, seq int, value int"),
        ["key"],
        "at",
        ["since", "seq"],
    )
    assert_rows_equal(
        joined_df, [(*probe, *find_latest_event(*probe[:2])) for probe in probes]
    )


def max_partition_share(df) -> float:
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(
    spark, with_settings
):
    with_settings({**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "16"})
    burst_time = datetime(1970, 1, 1, 0, 30)
    rows = [
        *generate_timestamped_rows(5, 2000),
        *(("burst", burst_time, 5000 + n, n * n % 7) for n in range(1000)),
    ]
    probes_df = create_df(
        spark, rows, "key string, at timestamp_ntz, id int, other int"
    )

    changes_df = detect_value_changes(probes_df, ["key"], ["at", "id"], "other")
    expected = [
        (*row, prev[3])
        for prev, row in pairwise(sorted(rows))
        if prev[0] == row[0] and prev[3] != row[3]
    ]
    assert_rows_equal(changes_df, expected)
    assert max_partition_share(changes_df.filter("key = 'burst'")) < 0.4

    events = [
        ("burst", burst_time + timedelta(microseconds=n % 3 - 1), n) for n in range(300)
    ]
    events_df = create_df(spark, events, "key string, since timestamp_ntz, seq int")
    joined_df = as_of_join(probes_df, events_df, ["key"], "at", ["since", "seq"])
    assert_rows_equal(
        joined_df,
        [
            (*row, *((burst_time, 298) if row[0] == "burst" else (None, None)))
            for row in rows
        ],
    )
    assert max_partition_share(joined_df.filter("key = 'burst'")) < 0.4


def test_row_numbers_are_ordered_and_contiguous(spark):
    rows = [
        (major, minor)
        for major in (-(2**62), 0, 5, 2**62)
        for minor in range(700 if major == 5 else 30)
    ]
    unordered_df = create_df(
        spark, Random(1).sample(rows, len(rows)), "major long, minor int"
    )
    numbered_df = with_row_number(unordered_df, ["major", "minor"], "number", after=40)
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(rows, 41)]
    )


def test_describe_integers_computes_exact_medians(spark):
    rng, groups = Random(4), defaultdict(list)
    for key in range(120):
        bound = rng.choice([3, 70_000, 2**31])
        groups[key] = [
            rng.randrange(-bound, bound)
            for _ in range(rng.choice([1, 2, 3, 4, 10, 101]))
        ]
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value bigint",
    )
    expected = [
        (key, len(values), fmean(values), float(median(values)))
        for key, values in groups.items()
    ]
    assert_rows_equal(describe_integers(df, ["key"], "value"), expected)


def test_assigned_ids_are_contiguous_and_independent_of_partitioning(spark):
    new_df = spark.range(3000).toDF("name")
    existing_df = create_literal_df(spark, [(2**40,), (3,)], "id bigint")
    rows_with_ids = assign_ids(new_df, ["name"], existing_df, "id").collect()
    assert sorted(row.id for row in rows_with_ids) == list(
        range(2**40 + 1, 2**40 + 3001)
    )
    assert_rows_equal(
        assign_ids(new_df.repartition(3), ["name"], existing_df, "id"), rows_with_ids
    )


def test_price_band_boundaries(spark):
    band_by_price = {
        0: 1,
        199_999: 1,
        200_000: 2,
        499_999: 2,
        500_000: 3,
        999_999: 3,
        1_000_000: 4,
        4_999_999: 4,
    }
    band_by_price |= {
        5_000_000: 5,
        19_999_999: 5,
        20_000_000: 6,
        99_000_000: 6,
        -1: None,
        199_999.5: None,
        99_000_001: None,
    }
    prices_df = create_df(spark, [(price,) for price in band_by_price], "price double")
    assert (
        dict(
            with_price_band(prices_df, create_standard_bands(spark))
            .drop("house_type")
            .collect()
        )
        == band_by_price
    )


def test_large_band_table_uses_equi_join(spark):
    rng = Random(5)
    lower_bounds = [rng.uniform(-1e4, 1e6) // 1 for _ in range(3 * MAX_INLINE_BANDS)]
    bands = [
        (band_id, f"band {band_id}", low, low + rng.uniform(-10, 2e4))
        for band_id, low in enumerate(lower_bounds)
    ]
    bands += [(900, "open", 0.0, None), (901, "vast", 1e7, 1e300)]
    prices = [
        *lower_bounds,
        *(rng.uniform(-2e4, 2e6) for _ in range(500)),
        1e299,
        1e301,
        5e5,
        5e5,
    ]

    def find_band(price: float) -> tuple:
        return min(
            (band[:2] for band in bands if band[3] and band[2] <= price <= band[3]),
            default=(None, None),
        )

    prices_df = create_df(
        spark, [(price,) for price in [*prices, None]], "price double"
    )
    banded_df = with_price_band(
        prices_df, create_df(spark, bands, SCHEMAS[HOUSE_TYPES])
    )
    assert_scalable_plan(banded_df)
    assert_rows_equal(
        banded_df,
        [(price, *find_band(price)) for price in prices] + [(None, None, None)],
    )


def test_applying_differences_rebuilds_table(spark, monkeypatch):
    monkeypatch.setattr(differences, "COPIES_PER_CHUNK", 7)
    rng = Random(6)
    versions = [
        [
            (rng.choice([*"aAbc", "", None]), rng.choice([*range(20), None]))
            for _ in range(200)
        ]
        + extra_rows
        for extra_rows in (
            [("gone", 1), *[("shrinks", None)] * 50],
            [*[("shrinks", None)] * 21, *[(None, 99)] * 100],
        )
    ]
    base_df, current_df = (
        create_df(spark, rows, "name string, size int") for rows in versions
    )
    changes_df = differences.compute_differences(base_df, current_df)
    before, after = map(Counter, versions)
    expected = [(*row, "insert", count) for row, count in (after - before).items()]
    expected += [(*row, "delete", count) for row, count in (before - after).items()]
    assert_rows_equal(changes_df.drop("copies_after"), expected)
    assert_rows_equal(differences.apply_differences(base_df, changes_df), versions[1])


def test_conform_to_schema_and_update_where(spark):
    df = conform_to_schema(
        create_df(spark, [("1", "x"), ("2", "y")], "id string, extra string"),
        "note string, id int",
    )
    updated_df = update_where(
        df, F.col("id") == 2, {"id": F.lit(5), "note": F.col("id").cast("string")}
    )
    assert_rows_equal(updated_df, [(None, 1), ("2", 5)])
