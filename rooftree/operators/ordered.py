"""Skew-resistant, order-dependent operations that never sort all of a key's rows in a single task.

Each operation splits the rows into buckets, processes the buckets in parallel, and uses one summary row per bucket
to carry state forward to later buckets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rooftree.operators.ranges import range_bucket_id, sample_range_bounds
from rooftree.operators.rows import collection_literal
from rooftree.sources.scratch import checkpoint_reliably, materialize_as_parquet

NUMBERING_BUCKETS = 256

# A bucket of integers holds at most 2 ** 16 distinct values.
VALUE_BUCKET_BITS = 16


def _with_range_bucket(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``_slice``, a range bucket id. Sampled bounds keep the buckets balanced despite skew on a key or time.

    The input is read three times, so it should be materialized.
    """
    sort_key = F.struct(*sort_cols)
    return df.withColumn(
        "_slice", range_bucket_id(sort_key, sample_range_bounds(df, sort_key))
    )


def _bucket_windows(
    keys: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows that share a sort: the bucket up to the current row and its ties, and the whole bucket."""
    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return running_window, running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _cross_bucket_window(keys: Sequence[str], is_bucket_start: Column) -> WindowSpec:
    """Return a window that groups the first rows of a key's buckets, leaving all other rows partitioned by bucket."""
    return Window.partitionBy(*keys, F.when(~is_bucket_start, F.col("_slice"))).orderBy(
        "_slice"
    )


def detect_value_changes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows whose non-null ``value_col`` differs from the key's previous value, which is added as ``previous``.

    ``order`` should be unique within a key, so that a bucket boundary can fall between any two rows.
    """
    running_window, bucket_window = _bucket_windows(keys, order)
    is_bucket_start = F.isnull("previous")
    is_changed = F.col("previous") != F.col(value_col)
    return (
        _with_range_bucket(materialize_as_parquet(df), F.xxhash64(*keys), *order)
        .withColumns(
            {
                "previous": F.lag(value_col).over(running_window),
                "_closing": F.last(value_col).over(bucket_window),
            }
        )
        .filter(is_bucket_start | is_changed)
        .withColumn(
            "previous",
            F.coalesce(
                "previous",
                F.lag("_closing").over(_cross_bucket_window(keys, is_bucket_start)),
            ),
        )
        .filter(is_changed)
        .drop("_slice", "_closing")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Join each row to its key's latest event at or before ``time_col``. Event columns are null if there is none.

    ``order`` sorts the events and must start with their timestamp. Null keys never match. Both sides are unioned into
    one timeline, so each is read once and there is no join fan-out. For equal timestamps, events sort first and a hash
    distributes the remaining rows across buckets.
    """
    payload_cols = [
        *order,
        *(name for name in events.columns if name not in (*keys, *order)),
    ]
    event_rows = events.dropna(subset=keys).select(
        *keys, F.col(order[0]).alias(time_col), F.struct(*payload_cols).alias("_event")
    )
    merged = materialize_as_parquet(
        df.unionByName(event_rows, allowMissingColumns=True)
    )
    timeline = _with_range_bucket(
        merged,
        F.xxhash64(*keys),
        time_col,
        F.isnull("_event"),
        F.xxhash64(*merged.columns),
    )

    running_window, bucket_window = _bucket_windows(keys, [time_col])
    is_bucket_start = F.row_number().over(running_window) == 1
    bucket_matches = timeline.select(
        *df.columns,
        "_slice",
        F.isnull("_event").alias("_is_row"),
        is_bucket_start.alias("_opens"),
        F.max("_event").over(running_window).alias("_match"),
        F.when(is_bucket_start, F.max("_event").over(bucket_window)).alias("_closing"),
    )
    preceding_buckets = _cross_bucket_window(keys, F.col("_opens")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        bucket_matches.filter(F.col("_is_row") | F.col("_opens"))
        .withColumn("_carried", F.max("_closing").over(preceding_buckets))
        .withColumn(
            "_match", F.greatest("_match", F.max("_carried").over(bucket_window))
        )
        .filter("_is_row")
        .select(*df.columns, "_match.*")
    )


def describe_integers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``size``, ``mean`` and exact ``median`` of a non-null integer column per key.

    A histogram of value ranges locates the buckets that hold the two middle positions, and only those are sorted.
    """
    counts = checkpoint_reliably(df.groupBy(*keys, value_col).count())
    counts = counts.withColumn("_slice", F.shiftright(value_col, VALUE_BUCKET_BITS))
    key_window = Window.partitionBy(*keys)
    buckets = (
        counts.groupBy(*keys, "_slice")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.col(value_col).cast("double") * F.col("count")).alias("_sum"),
        )
        .withColumns(
            {
                "size": F.sum("count").over(key_window),
                "_sum": F.sum("_sum").over(key_window),
                "_before": F.sum("count").over(key_window.orderBy("_slice"))
                - F.col("count"),
            }
        )
    )
    midpoint = F.col("size") / 2
    contains_median = midpoint.between(
        F.col("_before"), F.col("_before") + F.col("count")
    )
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    ) - F.col("count")
    return (
        counts.join(buckets.filter(contains_median).drop("count"), [*keys, "_slice"])
        .withColumn("_before", F.col("_before") + offset_in_bucket)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            (F.max("_sum") / F.max("size")).alias("mean"),
            F.avg(value_col).alias("median"),
        )
    )


def global_row_index(df: DataFrame, bucket_col: str, *order: Column | str) -> Column:
    """Return each row's zero-based global index, ordered by ``bucket_col`` and then by ``order`` within a bucket.

    Bucket ids start at 0 and must be bounded in number, because bucket sizes are eagerly collected to the driver.
    """
    bucket_sizes = dict(df.groupBy(bucket_col).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(index, 0) for index in range(max(bucket_sizes, default=0))),
        initial=0,
    )
    row_in_bucket = F.row_number().over(Window.partitionBy(bucket_col).orderBy(*order))
    return (
        F.get(collection_literal(list(offsets), "array<bigint>"), bucket_col)
        + row_in_bucket
        - 1
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``. ``df`` should be materialized and ``order`` must be unique."""
    bucketed = _with_range_bucket(df, *order)
    return bucketed.withColumn(
        output_col, after + 1 + global_row_index(bucketed, "_slice", *order)
    ).drop("_slice")


def assign_ids(
    new_df: DataFrame, keys: Sequence[str], existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign consecutive surrogate ids to rows with distinct keys, starting after the highest existing id, or at 1.

    Rows are bucketed by a hash of the key, so the ids depend only on the keys and are stable across task retries.
    ``new_df`` is read twice, to count and to number the rows, so it should be materialized.
    """
    bucketed = new_df.withColumn("_slice", F.pmod(F.hash(*keys), NUMBERING_BUCKETS))
    max_id_df = existing_df.agg(
        F.lit(-1).alias("_slice"), F.coalesce(F.max(id_column), F.lit(0)).alias("count")
    )
    bucket_sizes = dict(
        max_id_df.unionByName(bucketed.groupBy("_slice").count()).collect()
    )
    offsets = accumulate(
        bucket_sizes.get(index, 0) for index in range(-1, NUMBERING_BUCKETS - 1)
    )
    bucket_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    row_in_bucket = F.row_number().over(Window.partitionBy("_slice").orderBy(*keys))
    return bucketed.withColumn(id_column, bucket_offset + row_in_bucket).drop("_slice")
