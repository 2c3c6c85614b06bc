"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.components import connected_components
from rooftree.llm.vantage import find_hamming_edges
from rooftree.llm.workers import with_text_results
from rooftree.operators.joins import find_hot_keys, skew_join
from rooftree.sources.scratch import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

# Shingles of long texts are hashed and counted in batches, which also keeps the per-batch bit counts within 16 bits.
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in more than half of the XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count every time they occur. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text. Null texts are treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_text_results(docs, fingerprint_batch, "fingerprint long")


def _cluster_fingerprints(
    fingerprints_df: DataFrame, key_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its cluster id (``root``) and the minimum key of its rows (``lowest``).

    Identical fingerprints are deduplicated by a partial aggregation, so their count does not affect the search.
    """
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min(key_col).alias("lowest"))
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    id in the connected component, or null if all its ids are null. Null and empty texts have fingerprint 0 and are
    linked like any other. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    Texts are read once, without truncation, and are never shuffled.
    """
    fingerprints_df = materialize_as_parquet(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    clusters_df = materialize_as_parquet(
        _cluster_fingerprints(fingerprints_df, "doc_id", max_distance)
    )
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("lowest").alias("component_id")
    )
    lookup_df = skew_join(
        clusters_df,
        component_ids_df,
        ["root"],
        "inner",
        find_hot_keys(clusters_df, ["root"]),
    ).select("fingerprint", "component_id")
    result_df = skew_join(
        fingerprints_df,
        lookup_df,
        ["fingerprint"],
        "inner",
        find_hot_keys(fingerprints_df, ["fingerprint"]),
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` cluster: the one with the smallest id.

    Null ids sort last, and ties between rows with the same id are broken by the hash of the text.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text")
    )
    clusters_df = _cluster_fingerprints(
        with_fingerprints(docs.select(sort_key.alias("key"), "text"), shingle_words),
        "key",
        max_distance,
    )
    # A string join key needs no implicit cast, which lets dropDuplicates reuse the join's shuffle.
    retained_keys_df = clusters_df.groupBy("root").agg(
        F.min("lowest").cast("string").alias("key")
    )
    keyed_df = docs.select(
        sort_key.cast("string").alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_df.join(retained_keys_df, "key").dropDuplicates(["key"]).select("row.*")
    )
