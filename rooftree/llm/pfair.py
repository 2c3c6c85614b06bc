"""Compute one period of a proportionate-fair (Pfair) schedule (Baruah et al., 1996) with built-in Spark functions.

Each source gets an integer ``share`` of every ``period`` slots, giving it the weight ``w = share / period``. Its block
``j`` (zero-based) is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned
to the released block with the earliest deadline, so every source always stays less than one block from its share.

A period can be as long as the corpus, so it is split into segments that are scheduled independently and in parallel.
At the start of a segment, every block past its deadline has been scheduled, which leaves at most one block per source
with unknown status. The *backlog* at a slot (blocks released before it minus elapsed slots) does not depend on the
scheduling order, and its minima determine exactly which of those blocks are still pending.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.operators.rows import collection_literal, bind_once
from rooftree.session import get_shuffle_partitions

SEGMENT_SLOTS = 512


def _wide_multiply(left: Column, right: Column) -> Column:
    """Multiply two block counts as decimals, since the product can overflow 64 bits."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _range_array(start: Column, end: Column) -> Column:
    return F.slice(F.sequence(start, end), 1, (end - start).cast("int"))


def release_of(block: Column, share: Column, period: Column) -> Column:
    """Return the earliest slot for a block whose source gets ``share`` of every ``period`` slots."""
    return F.call_function("div", _wide_multiply(block, period), share)


def deadline_of(block: Column, share: Column, period: Column) -> Column:
    """Return the slot before which the block must be scheduled."""
    return F.call_function(
        "div", _wide_multiply(block + 1, period) + (share - 1), share
    )


def _count_released_before(slot: Column, share: Column, period: Column) -> Column:
    return F.call_function("div", _wide_multiply(slot, share) + (period - 1), period)


def earliest_deadline_first(
    shares: Column, scheduled: Column | None = None, end: Column | None = None
) -> Column:
    """Return the source index assigned to each slot, given an array of integer shares. Ties go to the lowest index.

    Resumes from the per-source block counts in ``scheduled`` (default: 0) and stops at slot ``end`` (default: period).
    """
    scheduled = (
        F.array_repeat(F.lit(0).cast("long"), F.size(shares))
        if scheduled is None
        else scheduled
    )

    def build_candidate(block: Column, share: Column, period: Column) -> Column:
        release = release_of(block, share, period)
        deadline = deadline_of(block, share, period)
        return F.when(
            share > 0,
            F.struct(
                block.alias("block"),
                release.alias("release"),
                deadline.alias("deadline"),
            ),
        )

    def init_state(period: Column) -> Column:
        candidates = F.zip_with(
            scheduled,
            shares,
            lambda block, share: build_candidate(block, share, period),
        )
        return F.struct(
            period.alias("period"),
            candidates.alias("offers"),
            F.array().cast("array<int>").alias("order"),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def assign_slot(selected: Column) -> Column:
            def advance_source(candidate: Column, source: Column) -> Column:
                return F.when(
                    source == selected,
                    build_candidate(candidate.block + 1, shares[source], state.period),
                ).otherwise(candidate)

            candidates = F.transform(state.offers, advance_source)
            order = F.array_append(state.order, selected)
            return F.struct(
                state.period.alias("period"),
                candidates.alias("offers"),
                order.alias("order"),
            )

        deadlines = F.transform(
            state.offers,
            lambda candidate: F.when(candidate.release <= slot, candidate.deadline),
        )
        return bind_once(
            bind_once(
                deadlines,
                lambda arr: F.array_position(arr, F.array_min(arr)).cast("int") - 1,
            ),
            assign_slot,
        )

    slots = _range_array(
        _array_sum(scheduled), _array_sum(shares) if end is None else end
    )
    return F.aggregate(
        slots, bind_once(_array_sum(shares), init_state), schedule_slot
    ).order


def _compute_prior_backlogs(
    segments: DataFrame, last_segment: int, shares: Column, period: Column
) -> DataFrame:
    """Return ``lows`` for each ``segment`` but the first: every ``backlog`` size and its latest prior ``slot``.

    Backlog minima occur just before a release, so only those slots are checked. There are fewer sizes than sources.
    """

    def get_release_slots(share: Column) -> Column:
        blocks = _range_array(
            *(
                _count_released_before(F.col(bound), share, period)
                for bound in ("start", "end")
            )
        )
        return F.transform(blocks, lambda block: release_of(block, share, period))

    num_released = _array_sum(
        F.transform(
            shares, lambda share: _count_released_before(F.col("start"), share, period)
        )
    )
    sorted_releases = F.posexplode(
        F.sort_array(F.flatten(F.transform(shares, get_release_slots)))
    ).alias("more", "slot")
    valid_until = F.lead("segment", default=last_segment).over(
        Window.partitionBy("backlog").orderBy("segment")
    )
    return (
        segments.withColumn("released", num_released)
        .select("segment", "released", sorted_releases)
        .withColumn("backlog", F.col("released") + F.col("more") - F.col("slot"))
        .filter(F.col("backlog") < F.size(shares))
        .groupBy("segment", "backlog")
        .agg(F.max("slot").alias("slot"))
        .withColumn("until", valid_until)
        .withColumn(
            "segment", F.explode(_range_array(F.col("segment") + 1, F.col("until") + 1))
        )
        .groupBy("segment")
        .agg(F.collect_list(F.struct("backlog", "slot")).alias("lows"))
    )


def _count_scheduled_before(
    start: Column, prior_backlogs: Column, shares: Column, period: Column
) -> Column:
    """Return the number of blocks per source that ``earliest_deadline_first`` schedules before slot ``start``.

    A pending block has been in every backlog since its release, so its position in the current backlog cannot exceed
    the smallest of their sizes. Blocks are greedily assigned the highest such free position, latest deadline first.
    """

    def get_last_released_block(share: Column, source: Column) -> Column:
        def build_block_struct(block: Column) -> Column:
            since_release = bind_once(
                release_of(block, share, period),
                lambda release: F.filter(prior_backlogs, lambda x: x.slot > release),
            )
            deadline = deadline_of(block, share, period)
            max_position = F.least(F.array_min(since_release.backlog), F.size(shares))
            return F.struct(
                deadline.alias("deadline"),
                source.alias("source"),
                max_position.alias("room"),
            )

        return F.when(
            (share > 0) & (start > 0),
            bind_once(
                _count_released_before(start, share, period) - 1, build_block_struct
            ),
        )

    def assign_position(state: Column, block: Column) -> Column:
        def update_state(position: Column) -> Column:
            free_positions = F.array_remove(state.free, position)
            pending = F.array_append(state.waiting, block.source)
            return F.when(F.isnull(position), state).otherwise(
                F.struct(free_positions.alias("free"), pending.alias("waiting"))
            )

        return bind_once(
            F.array_max(F.filter(state.free, lambda position: position <= block.room)),
            update_state,
        )

    def subtract_pending(pending: Column) -> Column:
        return F.transform(
            released_counts,
            lambda count, source: count - F.array_contains(pending, source).cast("int"),
        )

    released_counts = F.transform(
        shares, lambda share: _count_released_before(start, share, period)
    )
    positions = _range_array(
        F.lit(1).cast("long"), _array_sum(released_counts) - start + 1
    )
    initial_state = F.struct(
        positions.alias("free"), F.array().cast("array<int>").alias("waiting")
    )
    sorted_blocks = F.sort_array(
        F.array_compact(F.transform(shares, get_last_released_block)), asc=False
    )
    return F.aggregate(
        sorted_blocks,
        initial_state,
        assign_position,
        lambda state: subtract_pending(state.waiting),
    )


def build_slot_schedule(
    spark: SparkSession, shares: Sequence[int], segment_slots: int = SEGMENT_SLOTS
) -> DataFrame:
    """Return the ``slot`` of every ``block`` of every ``source`` in one period. Source indices are zero-based.

    ``segment_slots`` only affects how the work is partitioned. The cost per slot grows with the number of sources.
    """
    segment_size = max(segment_slots, len(shares))
    period = F.lit(sum(shares))
    shares_col = collection_literal(list(shares), "array<long>")
    num_segments = ceil(sum(shares) / segment_size)
    num_partitions = max(min(num_segments, get_shuffle_partitions(spark)), 1)
    start = F.col("id") * segment_size
    segments = spark.range(num_segments, numPartitions=num_partitions).select(
        F.col("id").alias("segment"),
        start.alias("start"),
        F.least(start + segment_size, period).alias("end"),
    )
    source_order = earliest_deadline_first(shares_col, F.col("taken"), F.col("end"))
    block_rank = F.row_number().over(
        Window.partitionBy("start", "source").orderBy("slot")
    )
    return (
        segments.join(
            _compute_prior_backlogs(segments, num_segments - 1, shares_col, period),
            "segment",
            "left",
        )
        # Repartition explicitly: Spark would coalesce this little data into one task, but each row is expensive.
        .repartition(num_partitions, "start")
        .withColumn(
            "taken",
            _count_scheduled_before(F.col("start"), F.col("lows"), shares_col, period),
        )
        .select("start", "taken", F.posexplode(source_order).alias("step", "source"))
        .withColumns(
            {"taken": F.get("taken", "source"), "slot": F.col("start") + F.col("step")}
        )
        .select("source", (F.col("taken") + block_rank - 1).alias("block"), "slot")
    )
