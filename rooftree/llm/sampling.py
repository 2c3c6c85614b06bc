"""Deterministic, size-limited document sampling for model training."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.rows import keep_first

MAX_LABELS = 500


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Cast ``label`` to an integer and keep the rows where it is 0 or 1. Boolean labels are accepted."""
    return labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    """Return a stratified sample of at most ``rows_per_label`` documents per label, adding ``label`` and ``weight``.

    ``labels`` has columns ``doc_id`` and ``label``; rows with a null in either are ignored. ``weight`` is the number of
    labelled rows that a sampled row represents. Ids are downsampled by hash before any shuffle, so a frequent label
    costs no more than a rare one, and ``docs`` is only scanned. If rows share an id, the one that sorts first is kept.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    label_count = (
        F.create_map(*map(F.lit, chain(*label_counts)))[F.col("label")]
        if label_counts
        else F.lit(1)
    )
    sample_key = uniform("doc_id")
    # Oversample so that enough ids pass the filter with very high probability.
    candidates_df = labels.filter(
        sample_key * label_count < 2 * rows_per_label + 50
    ).distinct()
    sampled_ids_df = (
        candidates_df.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("label").orderBy(sample_key, "doc_id")
            ),
        )
        .filter(F.col("place") <= rows_per_label)
        .select(
            "doc_id",
            "label",
            F.greatest(label_count / rows_per_label, F.lit(1.0)).alias("weight"),
        )
    )
    # Repartition explicitly: Spark would coalesce so few rows into one task, but downstream work is expensive per row.
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    matched_df = docs.join(F.broadcast(sampled_ids_df), "doc_id").repartition(
        num_partitions, "doc_id"
    )
    return keep_first(matched_df, ["doc_id", "label"], docs.columns)
