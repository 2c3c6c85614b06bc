"""Range partitioning into buckets of roughly equal size, using bounds drawn from a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rooftree.operators.rows import bind_once
from rooftree.session import get_shuffle_partitions

# Several ranges share each shuffle partition, which evens out random variation in their sizes.
RANGES_PER_PARTITION = 4
MAX_RANGES = 2**16
SAMPLED_ROWS_PER_RANGE = 16

# Range bounds are serialized as JSON, whose default formats would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sample_range_bounds(df: DataFrame, key: Column) -> Column:
    """Return a constant, sorted array of at most ``MAX_RANGES`` values of ``key`` that split the rows evenly.

    ``key`` should be compact and unique, since rows with equal keys share a range. Sampling affects only
    partitioning, never the result.
    """
    num_ranges = min(
        MAX_RANGES, RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_RANGE * num_ranges / max(df.count(), 1))
    sampled_keys = df.sample(fraction, seed=0).select(key.alias("key"))
    step = F.ceil(F.size("keys") / num_ranges)
    bounds = F.array_distinct(F.filter("keys", lambda _, index: index % step == 0))
    sorted_keys = sampled_keys.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    bounds_json = sorted_keys.select(
        F.to_json(bounds, _JSON_TIMESTAMP_OPTIONS)
    ).first()[0]
    return F.from_json(
        F.lit(bounds_json),
        ArrayType(sampled_keys.schema["key"].dataType),
        _JSON_TIMESTAMP_OPTIONS,
    )


def range_bucket_id(key: Column, bounds: Column) -> Column:
    """Count the bounds less than or equal to ``key`` by binary search. The id is non-decreasing in ``key``."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(MAX_RANGES.bit_length())))
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return bind_once(key, binary_search)
