"""Tests for source mixing and its per-slot Pfair scheduling guarantees."""

from collections import Counter
from fractions import Fraction
from math import ceil, e, pi
from random import Random

import pytest
from pyspark.sql import functions as F

from rooftree.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_tempered_weights,
    to_integer_shares,
)
from rooftree.llm.pfair import (
    deadline_of,
    earliest_deadline_first,
    release_of,
    build_slot_schedule,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.tables import create_df


def test_source_lag_stays_below_one_block(spark):
    rng = Random(1)
    cases = [
        (rng.choices([0, 1, 1, 2, 3, 7, 19, 40], k=rng.randint(0, 12)),)
        for _ in range(300)
    ]
    schedules_df = create_df(spark, cases, "shares array<int>").withColumn(
        "order", earliest_deadline_first(F.col("shares"))
    )
    for shares, order in schedules_df.collect():
        period, allocated = sum(shares), Counter()
        assert len(order) == period
        for time, chosen in enumerate(order, 1):
            allocated[chosen] += 1
            assert all(
                abs(allocated[source] * period - share * time) < period
                for source, share in enumerate(shares)
            )


def brute_force_schedule(shares: list[int]) -> list[tuple]:
    period = sum(shares)
    allocated = [0] * len(shares)
    rows = []
    for slot in range(period):
        released = [
            source
            for source, share in enumerate(shares)
            if share and allocated[source] * period // share <= slot
        ]
        chosen = min(
            released,
            key=lambda source: ceil(
                Fraction((allocated[source] + 1) * period, shares[source])
            ),
        )
        rows.append((chosen, allocated[chosen], slot))
        allocated[chosen] += 1
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_parallel_segment_schedule_matches_sequential_schedule(spark, seed):
    rng = Random(seed)
    shares = [0, 1, *(int(3000 ** rng.random()) for _ in range(2 + 7 * seed))]
    rng.shuffle(shares)
    assert_rows_equal(
        build_slot_schedule(spark, shares, segment_slots=1),
        brute_force_schedule(shares),
    )


def test_release_and_deadline_are_exact_when_products_exceed_64_bits(spark):
    block = 9 * 10**9 + 1
    share = 10**10 + 19
    period = 3 * 10**10 + 7
    time_columns = (
        time_fn(*map(F.lit, (block, share, period)))
        for time_fn in (release_of, deadline_of)
    )
    assert_rows_equal(
        spark.range(1).select(*time_columns),
        [(block * period // share, -(-(block + 1) * period // share))],
    )


def test_converts_weights_to_integer_shares():
    assert to_integer_shares([0.3, 0.7, 0], 10**6) == [3, 7, 0] and to_integer_shares(
        [1 / 3, 2 / 3], 10**6
    ) == [1, 2]
    assert to_integer_shares([400_002, 2, 90_000], 10**6) == [200_001, 1, 45_000]
    weights = [pi, e, 1, 1e-12]
    shares = to_integer_shares(weights, 10**6)
    assert all(
        abs(share - 10**6 * weight / sum(weights)) < 1
        for share, weight in zip(shares, weights)
    )


def test_long_period_fully_uses_small_sources_and_shuffles_rows_once(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.floor(F.cbrt("id")).cast("string")
    )
    docs_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    scheduled_df = schedule_sources(docs_df, block_rows=1)
    # Expect one shuffle for the rows and one for the slots assigned to each slice.
    assert get_physical_plan(scheduled_df).count("Exchange hashpartitioning") == 2

    rows = scheduled_df.select("slot", "source", "selected").orderBy("slot").collect()
    sizes = Counter(row.source for row in rows)
    allocated = Counter()
    weights = compute_tempered_weights(sizes)
    period = sum(weights.values())
    for time, row in enumerate(row for row in rows if row.selected):
        lag = weights[row.source] * time - allocated[row.source] * period
        assert row.slot == time and -weights[row.source] < lag < period
        allocated[row.source] += 1
    assert all(
        allocated[name] == size
        for name, size in sizes.items()
        if size <= len(rows) / len(sizes)
    )


def create_documents_by_source(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(doc_id, "", source) for doc_id, source in enumerate(sources)],
        "source string",
    )


def test_mix_is_earliest_deadline_first_until_a_source_is_exhausted(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    weights = {"hot": 13, "a": 3, "b": 3, None: 1, "absent": 5}
    docs_df = create_documents_by_source(
        spark, {"hot": 3000, "a": 200, "b": 301, None: 100, "unweighted": 7}
    )
    scheduled_df = schedule_sources(docs_df, weights, block_rows=2)
    rows = scheduled_df.withColumn("task", F.spark_partition_id()).collect()
    assert "Python" not in get_physical_plan(
        scheduled_df
    ) and "SinglePartition" not in get_physical_plan(scheduled_df)
    assert max(Counter(row.task for row in rows).values()) < 1500
    assert len(rows) == 3608
    assert {(row.slot, row.selected) for row in rows if row.source == "unweighted"} == {
        (None, False)
    }

    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    blocks, allocated = selected_rows[::2], Counter()
    for time, block in enumerate(blocks):
        assert (
            block.block == allocated[block.source]
            and block.release <= block.slot == time < block.deadline
        )
        assert block.deadline == min(
            pending.deadline for pending in blocks[time:] if pending.release <= time
        )
        allocated[block.source] += 1
        assert all(
            abs(allocated[name] - Fraction(weights[name], 20) * (time + 1)) < 1
            for name in ("hot", "a", "b", None)
        )
    assert allocated["a"] == 100

    rescheduled_df = schedule_sources(docs_df.repartition(5), weights, block_rows=2)
    assert_rows_equal(rescheduled_df, [row[:-1] for row in rows])
    assert mix_sources(docs_df, weights, block_rows=2).collect() == [
        row[:3] for row in selected_rows
    ]


def test_default_weights_downsample_only_large_sources(spark):
    sizes = {"hot": 640, "a": 99, "b": 50, "c": 10, "tiny": 1}
    assert compute_tempered_weights(sizes) == sizes | {"hot": 320}
    selected_counts = Counter(
        row.source
        for row in mix_sources(create_documents_by_source(spark, sizes)).collect()
    )
    num_blocks = sum(ceil(row_count / 4) for row_count in selected_counts.values())
    assert (
        selected_counts == sizes | {"hot": selected_counts["hot"]}
        and abs(selected_counts["hot"] / 4 - num_blocks * 320 / 480) < 1
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(*row, None) for row in EDGE_CASE_ROWS], "source string"
        )
    )
    scheduled_df = schedule_sources(docs_df).select("position", "rank", "weight")
    assert_rows_equal(
        scheduled_df,
        [(position, "rank", 1.0) for position in range(len(EDGE_CASE_ROWS))],
    )
    assert_rows_equal(mix_sources(docs_df), docs_df)


def test_empty_input_and_empty_or_negative_weights(spark):
    assert schedule_sources(create_documents_by_source(spark, {})).collect() == []
    assert mix_sources(create_documents_by_source(spark, {"a": 3}), {}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        schedule_sources(create_documents_by_source(spark, {"a": 3}), {"a": -1})
