"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes equal texts adjacent within each
range, and comparing each text with the previous one identifies runs of duplicates. Equality is decided on the full
text, never on a hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.ranges import range_bucket_id, sample_range_bounds
from rooftree.sources.scratch import materialize_as_parquet

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Length of the text prefix stored in a range bound, which keeps the bounds small for long texts.
SPLITTER_BYTES = 48


def normalise_text(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and return UTF-8 bytes. Null is treated as empty."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _text_key(content: Column) -> Column:
    """Build a (prefix, hash) sort key. The hash lets range bounds separate texts that share a prefix."""
    return F.struct(
        F.substring(content, 1, SPLITTER_BYTES).alias("head"),
        F.xxhash64(content).alias("rest"),
    )


def _row_sort_key(text_key: Column) -> Column:
    """Extend the text key with the id (nulls last), so that large duplicate groups can be split across ranges."""
    return F.struct(text_key.alias("text"), F.isnull("doc_id").alias("no_id"), "doc_id")


def assign_sorted_runs(docs: DataFrame) -> DataFrame:
    """Assign each document to a run of equal texts within its range. This is the only shuffle of the texts.

    Only runs at a range boundary can continue into an adjacent range, so the first row of each such run retains the
    text as ``edge_content``.
    """
    content = normalise_text(F.col("text"))
    range_bounds = sample_range_bounds(docs, _row_sort_key(_text_key(content)))
    bucketed = (
        docs.select("doc_id", content.alias("content"))
        .withColumn("key", _text_key(F.col("content")))
        .withColumn("range", range_bucket_id(_row_sort_key(F.col("key")), range_bounds))
    )
    content_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    full_range_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = bucketed.withColumns(
        {
            "place": F.row_number().over(content_window),
            "opens": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
            "at_edge": F.col("key").isin(
                F.min("key").over(full_range_window),
                F.max("key").over(full_range_window),
            ),
        }
    )
    projected = flagged.select(
        "doc_id",
        "range",
        "place",
        "opens",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("opens") & F.col("at_edge"), F.col("content")).alias(
            "edge_content"
        ),
    )
    run_window = Window.partitionBy("range", "run")
    runs = projected.withColumn(
        "run", F.count_if("opens").over(Window.partitionBy("range").orderBy("place"))
    )
    return runs.withColumns(
        {
            "run_id": F.min("doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    ).drop("place")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates when their ``normalise_text`` bytes are identical, regardless of length; null equals empty.
    Exactly one row per group is kept, the one with the smallest id (nulls last), even if entire rows are duplicated.
    Other columns are ignored, and empty input yields empty output.

    Groups that span several ranges are merged using one row per range, so no task has to hold the whole group.
    """
    runs = materialize_as_parquet(assign_sorted_runs(docs.select("doc_id", "text")))
    group_window = Window.partitionBy("edge_content")
    # Safe to broadcast: two narrow rows per range, and the number of ranges is bounded.
    boundary_runs = runs.filter(F.isnotnull("edge_content")).select(
        "range",
        "run",
        F.min("run_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        F.min("range").over(group_window).alias("first_range"),
    )
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("opens") & (F.col("range") == F.coalesce("first_range", "range"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate the documents, returning the rows that ``find_exact_duplicates`` marks as kept, unchanged."""

    def build_join_key(digest: Column | str) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest).alias("key")

    kept_keys = (
        find_exact_duplicates(docs).filter("kept").select(build_join_key("text_sha256"))
    )
    keyed_rows = docs.select(
        build_join_key(F.sha2(normalise_text(F.col("text")), 256)),
        F.struct("*").alias("row"),
    )
    return keyed_rows.join(kept_keys, "key").dropDuplicates(["key"]).select("row.*")
