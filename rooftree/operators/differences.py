"""Compute and apply diffs between two snapshots of a table that has no key and may contain duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows with more copies than this are split into chunks and replicated by multiple tasks.
COPIES_PER_CHUNK = 10_000


def compute_differences(base: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per distinct row whose count differs between the snapshots, using null-safe comparison.

    ``change_kind`` is "insert" or "delete", ``copies`` is the absolute change and ``copies_after`` is the new count.
    Inserts and deletes are computed in a single aggregation.
    """
    columns = base.columns
    combined = base.withColumn("_current", F.lit(False)).unionByName(
        current.withColumn("_current", F.lit(True))
    )
    counts = combined.groupBy(*columns).agg(
        F.count_if(~F.col("_current")).alias("_before"),
        F.count_if("_current").alias("copies_after"),
    )
    delta = F.col("copies_after") - F.col("_before")
    return counts.filter(delta != 0).select(
        *columns,
        F.when(delta > 0, "insert").otherwise("delete").alias("change_kind"),
        F.abs(delta).alias("copies"),
        "copies_after",
    )


def apply_differences(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconstruct the current snapshot by applying the output of ``compute_differences`` to the base.

    Only deletes are joined to the base, so Spark can avoid shuffling it when there are few of them.
    """
    columns = base.columns
    is_delete = F.col("change_kind") == "delete"
    join_condition = [
        F.col(f"base.`{name}`").eqNullSafe(F.col(f"deleted.`{name}`"))
        for name in columns
    ]
    retained = base.alias("base").join(
        changes.filter(is_delete).alias("deleted"), join_condition, "left_anti"
    )
    copies_to_add = F.when(is_delete, F.col("copies_after")).otherwise(F.col("copies"))
    return retained.unionByName(
        _replicate_rows(changes.select(*columns, copies_to_add.alias("_copies")))
    )


def _replicate_rows(rows: DataFrame) -> DataFrame:
    copies = F.col("_copies")
    chunks = (
        rows.filter(copies > COPIES_PER_CHUNK)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_done", "_copies"
        )
        .withColumn(
            "_copies", F.least(copies - F.col("_done"), F.lit(COPIES_PER_CHUNK))
        )
        .drop("_done")
    )
    all_chunks = rows.filter(copies.between(1, COPIES_PER_CHUNK)).unionByName(chunks)
    return all_chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop(
        "_copy", "_copies"
    )
