"""Interleave sources to target weights with proportionate-fair (Pfair) scheduling, using built-in Spark functions.

Each source is randomly ordered and split into blocks of documents. ``pfair`` derives each block's release time and
deadline from its source's weight and assigns slots by earliest deadline first. In any prefix of the schedule, each
source deviates from its target share by less than one block. Integer shares make the schedule periodic, so a single
period determines the slot of every block.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil, floor, isfinite, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.pfair import deadline_of, release_of, build_slot_schedule
from rooftree.llm.sampling import uniform
from rooftree.operators.ranges import MAX_RANGES, RANGES_PER_PARTITION
from rooftree.operators.rows import collection_literal
from rooftree.session import get_shuffle_partitions
from rooftree.sources.scratch import materialize_as_parquet

# Bounded because source sizes are collected to the driver and their shares are serialised with every task.
MAX_SOURCES = 10_000

# The period is capped at the number of blocks in the corpus or this many slots, whichever is larger.
SMALL_CORPUS_PERIOD = 10_000

# Approximate maximum rows per slice when sorting a source. Slices grow larger once there are ``MAX_RANGES`` of them.
SLICE_ROWS = 2**16
SLICE_KEY_COLUMNS = ["source", "slice"]

RESULT_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

Source = str | None


def count_rows_by_source(docs: DataFrame) -> dict[Source, int]:
    """Return the row count for each ``source``, treating null as its own source."""
    sizes = dict(docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return sizes


def compute_tempered_weights(
    sizes: Mapping[Source, int], exponent: float = 0.5
) -> dict[Source, int]:
    """Compute integer weights that downsample large sources and never oversample any source.

    Up to the mean size, a source's weight equals its size. Above it, the weight is ``mean * (size / mean) ** exponent``.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, floor(mean * (size / mean) ** exponent))
        for source, size in sizes.items()
    }


def to_integer_shares(weights: Sequence[float], max_period: int) -> list[int]:
    """Convert the weights to the smallest integers with the same ratio.

    If their sum would exceed ``max_period``, they are scaled to sum to it, each with a rounding error below one.
    """
    total = sum(map(Fraction, weights)) or 1
    exact_weights = [Fraction(weight) / total for weight in weights]
    approx_weights = [weight.limit_denominator(max_period) for weight in exact_weights]
    period = lcm(*(weight.denominator for weight in approx_weights))
    if sum(approx_weights) == 1 and period <= max_period:
        return [int(weight * period) for weight in approx_weights]
    cumulative_shares = (
        floor(weight * max_period) for weight in accumulate(exact_weights, initial=0)
    )
    return [end - start for start, end in pairwise(cumulative_shares)]


def _lookup_by_source(values: Sequence[int]) -> Column:
    return F.get(collection_literal(list(values), "array<long>"), "source")


def _advance_position(position: Column, num_steps: Column, stride: int) -> Column:
    """Return ``position + num_steps * stride``, or null on 64-bit overflow, which is beyond the end of any mix."""
    return F.try_add(F.try_multiply(num_steps, F.lit(stride)), position)


def _find_first_exhausted_slot(
    slots: DataFrame, block_counts: Sequence[int], shares: Sequence[int]
) -> int:
    """Return the first slot whose source has run out of blocks."""
    exhausted_slots = slots.filter(
        F.col("block")
        == F.try_mod(_lookup_by_source(block_counts), _lookup_by_source(shares))
    )
    full_periods = F.call_function(
        "div", _lookup_by_source(block_counts), _lookup_by_source(shares)
    )
    return (
        exhausted_slots.agg(
            F.min(_advance_position(F.col("slot"), full_periods, sum(shares)))
        ).first()[0]
        or 0
    )


def _compute_slice_offsets(sliced_docs: DataFrame) -> DataFrame:
    """Return each slice's row count (``rows``) and offset within its source (``rows_before``).

    Collects at most ``MAX_RANGES + MAX_SOURCES`` rows to the driver.
    """
    spark = sliced_docs.sparkSession
    offsets = Counter()
    slices = []
    for source, slice_id, row_count in sorted(
        sliced_docs.groupBy(*SLICE_KEY_COLUMNS).count().collect()
    ):
        slices.append(
            {
                "source": source,
                "slice": slice_id,
                "rows": row_count,
                "rows_before": offsets[source],
            }
        )
        offsets[source] += row_count
    slices_literal = collection_literal(
        slices, "array<struct<source: int, slice: long, rows: long, rows_before: long>>"
    )
    indices = spark.range(len(slices), numPartitions=get_shuffle_partitions(spark))
    return indices.select(
        F.inline(F.array(F.get(slices_literal, F.col("id").cast("int"))))
    )


def _assign_slots_to_slices(
    sliced_docs: DataFrame, slots: DataFrame, shares: Sequence[int], block_rows: int
) -> DataFrame:
    """Return each slice's offset (``rows_before``) and the ``slots`` of its blocks, for at most one period."""
    share = F.greatest(_lookup_by_source(shares), F.lit(1))
    first_block = F.expr(f"rows_before div {block_rows}")
    last_block = F.least(
        F.expr(f"(rows_before + rows - 1) div {block_rows}"), first_block + share - 1
    )
    slot = _advance_position(
        F.col("slot"), F.call_function("div", F.col("number"), share), sum(shares)
    )
    return (
        _compute_slice_offsets(sliced_docs)
        .withColumn("number", F.explode(F.sequence(first_block, last_block)))
        .withColumn("block", F.col("number") % share)
        .join(slots.hint("merge"), ["source", "block"], "left")
        .groupBy(*SLICE_KEY_COLUMNS, "rows_before")
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
    )


def _build_schedule(
    docs: DataFrame, weights: Mapping[Source, float] | None, block_rows: int, seed: int
) -> DataFrame:
    """Return ``RESULT_COLUMNS`` with the original row, which is nested in a ``row`` struct.

    Each source is partitioned into slices in proportion to its size, so large sources are sorted in parallel. The slot
    table grows with the corpus and is never broadcast. Joining it on the slice key avoids a second shuffle of the rows.
    """
    if block_rows < 1 or not all(
        isfinite(weight) and weight >= 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "blocks need at least one row, and weights must be finite and not negative"
        )
    spark = docs.sparkSession
    sizes = count_rows_by_source(docs)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    block_counts = [ceil(sizes[source] / block_rows) for source in sources]
    weights = (
        compute_tempered_weights(dict(zip(sources, block_counts)))
        if weights is None
        else weights
    )
    shares = to_integer_shares(
        [weights.get(source, 0) for source in sources],
        max(sum(block_counts), SMALL_CORPUS_PERIOD),
    )
    slots = materialize_as_parquet(build_slot_schedule(spark, shares))
    period = max(sum(shares), 1)

    source_index = (
        F.coalesce(
            F.array_position(
                collection_literal(sources, "array<string>"), F.col("source")
            ),
            F.lit(len(sources)),
        )
        - 1
    )
    total_rows = sum(sizes.values())
    target_slices = min(
        max(
            total_rows / SLICE_ROWS,
            RANGES_PER_PARTITION * get_shuffle_partitions(spark),
        ),
        MAX_RANGES,
    )
    random_key = uniform("doc_id", F.lit(seed))
    slice_counts = [
        ceil(target_slices * sizes[source] / total_rows) for source in sources
    ]
    indexed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", source_index.cast("int").alias("source")
    )
    sliced_docs = indexed_docs.withColumn(
        "slice", F.floor(random_key * _lookup_by_source(slice_counts))
    )
    scheduled_docs = (
        sliced_docs.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*SLICE_KEY_COLUMNS).orderBy(random_key, "doc_id")
            ),
        )
        .join(
            materialize_as_parquet(
                _assign_slots_to_slices(sliced_docs, slots, shares, block_rows)
            ).hint("merge"),
            SLICE_KEY_COLUMNS,
        )
        .withColumn("rank", F.col("rows_before") + F.col("place") - 1)
        .withColumns(
            {
                "block": F.expr(f"rank div {block_rows}"),
                "share": F.nullif(_lookup_by_source(shares), F.lit(0)),
            }
        )
        .withColumn("in_slice", F.expr(f"block - rows_before div {block_rows}"))
        .withColumn(
            "slot",
            _advance_position(
                F.expr("get(slots, int(in_slice % share))"),
                F.expr("in_slice div share"),
                period,
            ),
        )
    )
    return scheduled_docs.select(
        "row",
        F.coalesce(F.col("share") / period, F.lit(0.0)).alias("weight"),
        "block",
        release_of(F.col("block"), F.col("share"), F.lit(period)).alias("release"),
        deadline_of(F.col("block"), F.col("share"), F.lit(period)).alias("deadline"),
        "slot",
        _advance_position(F.col("rank") % block_rows, F.col("slot"), block_rows).alias(
            "position"
        ),
        F.coalesce(
            F.col("slot") < _find_first_exhausted_slot(slots, block_counts, shares),
            F.lit(False),
        ).alias("selected"),
    )


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_rows: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with its position in a weighted interleaving by ``source``.

    ``weights`` defaults to ``compute_tempered_weights`` of the sources' block counts. ``weight`` is the source's share
    of the slots, ``block`` is the row's block index within its source, and ``release``, ``deadline`` and ``slot``
    describe that block. ``position`` is the row's sort key in the mix. The mix ends at the first slot whose source is
    exhausted, so the weights hold throughout; ``selected`` marks the rows before that point. Weights are met exactly
    unless their period exceeds the number of blocks in the corpus, in which case they are rounded, with an error of
    less than one block over the whole corpus.

    A source's last block may be partial. A null source uses the weight keyed by ``None``. Sources with no weight get
    null slots, and weights for absent sources are ignored. Within a source, rows with the same id or a null id are
    ordered consecutively. Text is not used, so null or long texts have no effect. Existing result columns are
    overwritten, and empty input yields empty output.
    """
    conflicting_columns = [
        name for name in docs.columns if name.lower() in RESULT_COLUMNS
    ]
    return _build_schedule(
        docs.drop(*conflicting_columns), weights, block_rows, seed
    ).select("row.*", *RESULT_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_rows: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, unchanged and sorted by their position in the mix."""
    return (
        _build_schedule(docs, weights, block_rows, seed)
        .filter("selected")
        .orderBy("position")
        .select("row.*")
    )
