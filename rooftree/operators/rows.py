"""General-purpose DataFrame helpers shared by the other operators."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_null(column_names: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, map(F.isnull, column_names))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into one output row per mapping."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as a single JSON string regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it repeatedly, e.g. inside a lambda."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return (
        unique_column_name(df, f"_{name}")
        if name.lower() in map(str.lower, df.columns)
        else name
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the schema's order and types, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(schema)
        )
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown for expensive expressions that are filtered later.

    Spark pushes a filter below a projection by inlining the expressions, which would parse each string several times.
    Filters on a generator's output are not pushed down, so the columns are routed through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols, F.struct(*alias_columns(columns)).alias("_row")
    ).select(*passthrough_cols, F.inline(F.array("_row")))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the column assignments to rows that match the condition, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def min_max_filter(df: DataFrame, column: str) -> Column:
    """Build a range filter from a numeric column's min and max, using literals so that scans can skip files."""
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order_by`` order. Null keys form one group.

    Partial aggregation means each task shuffles one row per key, so a hot key costs no more than any other.
    """
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order_by`` order. See ``keep_first``."""
    return _deduplicate(df, keys, order_by, F.max_by)


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    columns = df.columns
    payload = F.struct(*(name for name in columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(
            payload, F.struct(*order_by) if len(order_by) > 1 else order_by[0]
        ).alias("_row")
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )


def top_k_distinct(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the distinct rows with the ``k`` lowest keys. Rows that share a key must be exact duplicates.

    A top-k scan of the key column usually finds the cutoff key, which avoids shuffling the whole table. The whole
    table is deduplicated only if that scan returns too few distinct keys.
    """
    lowest_keys = sorted(
        {row[0] for row in df.select(key).orderBy(key).limit(4 * k).collect()}
    )
    candidates_df = (
        df.where(F.col(key) < lowest_keys[k]) if len(lowest_keys) > k else df
    )
    return candidates_df.distinct().orderBy(key).limit(k)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, along with the total row count, in a single pass."""
    dtypes = df.dtypes
    counts_df = df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.count(name) for name, _ in dtypes)).alias("filled"),
    )
    return counts_df.select(
        explode_rows(
            {
                "column_name": F.lit(name),
                "data_type": F.lit(data_type),
                "total_rows": F.col("rows"),
                "non_null_rows": F.get("filled", index),
            }
            for index, (name, data_type) in enumerate(dtypes)
        )
    )
