"""Single-pass approximate aggregates using fixed-size, mergeable sketches. Only sketches are shuffled, not rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Frequent-item sketches are pre-merged in this many groups, so that no task receives one from every input split.
MERGE_GROUPS = 64

# A frequent-item sketch with m counters overestimates a count by at most FREQUENT_ITEM_ERROR * row count / m.
FREQUENT_ITEM_ERROR = 3.5


def approx_cumulative_distinct(
    df: DataFrame, period_col: str, value_col: str
) -> DataFrame:
    """Return each period's row count and estimated distinct counts, per period (``in_period``) and cumulative (``to_date``).

    The window only has to merge one sketch per calendar period.
    """
    sketches_df = df.groupBy(period_col).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(value_col, DISTINCT_PRECISION).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy(period_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches_df.select(
        period_col,
        "rows",
        F.hll_sketch_estimate("sketch").alias("in_period"),
        F.hll_sketch_estimate(cumulative_sketch).alias("to_date"),
    )


def approx_quantiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each key's row count and one column per approximate percentile, e.g. ``p50``. Values are not interpolated."""
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped_df = df.groupBy(key_col).agg(
        F.count("*").alias("rows"), estimates.alias("estimates")
    )
    percentile_cols = (
        F.get("estimates", index).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return grouped_df.select(key_col, "rows", *percentile_cols)


def approx_frequent_values(
    df: DataFrame, value_col: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return every value that makes up at least ``min_share`` of the non-null rows, with its estimated ``count``.

    No value below ``min_share - tolerance`` is returned, and the count error is at most ``tolerance`` of those rows.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError(
            "the tolerance must lie above 0 and below the share, and the share at most at 1"
        )
    num_counters = F.lit(ceil(FREQUENT_ITEM_ERROR / tolerance))
    num_candidates = F.lit(ceil(1 / (min_share - tolerance)))
    partial_df = (
        df.filter(F.isnotnull(value_col))
        .select(value_col, (F.spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", value_col, num_counters).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
    )
    estimates_df = merged_df.select(
        "rows",
        F.inline(F.call_function("approx_top_k_estimate", "sketch", num_candidates)),
    )
    return estimates_df.filter(F.col("count") / F.col("rows") >= min_share).select(
        F.col("item").alias(value_col), "count"
    )
