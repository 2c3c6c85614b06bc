"""Join helpers for inputs of very different size or with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.session import get_shuffle_partitions

# Row count at which a key is considered hot, estimated from a sample. Tiny DataFrames are not worth sampling.
HOT_KEY_ROWS = 50_000
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_BYTES = 1024**2

# Only the most frequent keys are salted. Any others hold under 0.2% of the rows each and are joined as usual.
MAX_HOT_KEYS = 500
SALTS_PER_PARTITION = 4

# Maximum on-disk size, in bytes, of a table to broadcast.
MAX_BROADCAST_BYTES = 16 * 1024**2

# Maximum number of keys to push down to a scan as a filter.
MAX_PUSHED_KEYS = 1000


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_small(df: DataFrame) -> bool:
    return _estimated_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small, avoiding a shuffle of the other side's hot keys.

    Larger tables and tables of unknown size fall back to a shuffle join, where AQE splits skewed partitions.
    """
    return F.broadcast(df) if _is_small(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow DataFrame can be broadcast, measuring its data if the size estimate is too high."""
    if _is_small(df):
        return True
    row_bytes = F.octet_length(_concat_keys(df.columns)) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` for a later join, returning a superset of the rows whose keys occur in ``keys_df``.

    If ``df`` is large and the keys fit in a broadcast, a semi join drops the other rows before any shuffle.
    """
    keys_df = keys_df.select(*keys)
    if _is_small(df) or not fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df), list(keys), "left_semi")


def prefilter_with_pushdown(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like ``prefilter_by_keys``, but push a small key set down to the scan so Parquet statistics can skip data."""
    if _is_small(df):
        return df
    key_values = [
        row[key] for row in keys_df.select(key).limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    return (
        df.filter(F.col(key).isin(key_values))
        if len(key_values) <= MAX_PUSHED_KEYS
        else df
    )


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Null keys never match.

    An anti join can broadcast only its right side. To avoid shuffling a large table for a small batch, the existing
    keys are first reduced by a semi join with the batch's keys.
    """
    existing_keys = existing_df.select(*keys)
    if not _is_small(existing_keys) and _is_small(df):
        existing_keys = existing_keys.join(
            F.broadcast(df.select(*keys)), list(keys), "left_semi"
        )
    return df.join(existing_keys, list(keys), "left_anti")


def _concat_keys(keys: Sequence[str]) -> Column:
    return F.concat_ws("\x1f", *(F.col(key).cast("string") for key in keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the most frequent keys, for ``skew_join``. Sampling affects only partitioning, never the join result."""
    if _estimated_bytes(df) < MIN_SAMPLED_BYTES:
        return []
    counts = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(_concat_keys(keys).alias("key"))
        .count()
    )
    hot_counts = counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    return [
        row.key
        for row in hot_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def skew_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed DataFrame to one with few rows per key. ``how`` is "inner", "left" or "right".

    Rows with ``hot`` keys, as returned by ``find_hot_keys`` for ``skewed``, are salted across all shuffle partitions
    and the matching ``lookup`` rows are replicated for each salt. The salt depends only on the row and its source
    partition, so it is deterministic across task retries.

    A hash of the key is prepended to the join keys even without hot keys. This gives each side its own shuffle,
    which AQE needs in order to split a skewed partition, and lets the sort compare one number instead of long,
    similar strings.
    """
    if any(skewed.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"the keys {list(keys)} must have the same types on both sides to hash alike"
        )
    if not hot:
        return _join_by_hash(skewed, lookup, keys, how)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(skewed.sparkSession)
    is_hot = _concat_keys(keys).isin(*hot)
    salt = F.pmod(F.hash(*skewed.columns, F.spark_partition_id()), num_salts)
    salted = skewed.withColumns(
        {"_salt": F.when(is_hot, salt).otherwise(0), "_matched": F.lit(True)}
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    joined = _join_by_hash(salted, replicated, [*keys, "_salt"], how)
    # A hot key always has matches, so a right join must not emit its unmatched replicas as unmatched rows.
    return joined.filter(F.isnotnull("_matched") | ~is_hot).drop("_salt", "_matched")


def _join_by_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left, right = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (left, right))
    return left.join(right, ["_hash", *keys], how).drop("_hash")
