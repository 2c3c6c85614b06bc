"""Stupid-backoff language-model scoring (Brants et al., 2007), implemented by joining n-grams to count tables.

For each order, documents are exploded into n-grams, which are aggregated into a hash-partitioned count table and joined
to it on the same partitioning. The counts are then shuffled back to their documents and the log scores are summed. The
model is never broadcast or collected, so it can be as large as the corpus.

Two optimisations keep the shuffles small. Documents are exploded in blocks of about a million words and n-grams are
pre-aggregated within each block, so frequent n-grams cause no skew. In addition, the n-grams of each (block, hash
bucket) pair are packed into a single row of arrays. Each row holds about ``block_words ** 2 / total_words`` n-grams, so
above roughly 300 GB of text, raise ``block_words`` as far as memory allows. N-grams are identified by a 64-bit hash.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.texts import (
    sizes_to_bounds,
    extend_hashes,
    hash_words,
    to_list_array,
    owners,
    split_words,
    sum_by_group,
)
from rooftree.llm.workers import (
    parse_arrow_schema,
    ship_package,
    iter_text_slices,
    sanitised_text,
)
from rooftree.operators.rows import union_all
from rooftree.session import setting, get_shuffle_partitions
from rooftree.sources.scratch import staged, materialize_as_parquet

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

# Target number of words per document block, and thus of n-grams per hash bucket. A task needs about 150 bytes per word.
BLOCK_WORDS = 2**20
_NGRAMS_PER_TABLE_ROW = 2**16

# Each block is one large row, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _WordBlock:
    """A deserialised row of the ``stage_word_blocks`` table."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row_idx: int):
        self.words = np.frombuffer(
            zstandard.decompress(rows["words"][row_idx].as_py()), np.uint64
        )
        self.bounds = sizes_to_bounds(rows["lengths"][row_idx].values.to_numpy())
        self.owners = owners(self.bounds)
        self.words_before = np.arange(len(self.words)) - self.bounds[self.owners]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams that do not cross a document boundary."""
        hashes = self.words
        for _ in range(order - 1):
            hashes = extend_hashes(np.roll(hashes, 1), self.words)
        positions = np.flatnonzero(self.words_before >= order - 1)
        return positions, hashes[positions]

    def counts_by_place(
        self, order: int, totals: np.ndarray, leave_one_out: bool
    ) -> np.ndarray:
        """Return the count of the n-gram ending at each position, given the distinct n-grams' totals in hash order."""
        positions, hashes = self.ngrams(order)
        sort_idx = np.argsort(hashes, kind="stable")
        positions = positions[sort_idx]
        is_new_ngram = _run_start_mask(hashes[sort_idx])
        ngram_counts = totals[np.cumsum(is_new_ngram) - 1]
        if leave_one_out:
            doc_ngram_ids = np.cumsum(
                is_new_ngram | _run_start_mask(self.owners[positions])
            )
            ngram_counts = np.maximum(
                ngram_counts - np.bincount(doc_ngram_ids)[doc_ngram_ids], 0
            )
        counts = np.zeros(len(self.words), np.int64)
        counts[positions] = ngram_counts
        return counts


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def stage_word_blocks(
    docs: DataFrame, block_words: int = BLOCK_WORDS
) -> AbstractContextManager[DataFrame]:
    """Pack whole documents into blocks of ids, lengths and word hashes, and write them to a staging table."""
    ship_package(docs.sparkSession)
    schema = "doc_ids array<long>, lengths array<long>, n_words long, words binary"
    arrow_schema = parse_arrow_schema(schema)

    def pack_block(chunks: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, hashes = zip(*chunks)
        lengths = np.concatenate(lengths)
        words = np.concatenate(hashes)
        bounds = np.array([0, len(lengths)])
        doc_columns = [
            to_list_array(pa.concat_arrays(doc_ids), bounds),
            to_list_array(lengths, bounds),
        ]
        return pa.record_batch(
            [*doc_columns, [len(words)], [zstandard.compress(words.tobytes())]],
            arrow_schema,
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, block_size = [], 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], block_words)
        ):
            words = split_words(rows["text"])
            chunks.append(
                (
                    pa.concat_arrays([rows["doc_id"]]),
                    np.diff(words.bounds),
                    hash_words(words.values),
                )
            )
            block_size += len(words.values) + len(rows)
            if block_size >= block_words:
                yield pack_block(chunks)
                chunks, block_size = [], 0
        if chunks:
            yield pack_block(chunks)

    blocks_df = docs.select(F.col("doc_id").cast("long"), sanitised_text()).mapInArrow(
        build_blocks, schema
    )
    # Materialise the blocks, since their ids and contents are non-deterministic and could change on task retry.
    return staged(
        blocks_df.withColumn("block", F.monotonically_increasing_id()),
        **_SMALL_ROW_GROUP_OPTIONS
    )


def explode_ngrams(blocks_df: DataFrame, order: int, buckets: int) -> DataFrame:
    """Return the sorted distinct ``ngrams`` and their ``counts`` for each ``block`` and hash ``bucket``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row_idx in (
            (batch, row_idx) for batch in batches for row_idx in range(len(batch))
        ):
            ngrams, counts = np.unique(
                _WordBlock(batch, row_idx).ngrams(order)[1], return_counts=True
            )
            bucket_ids = (
                (ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ).astype(np.int64)
            bounds = np.append(
                np.flatnonzero(_run_start_mask(bucket_ids)), len(bucket_ids)
            )
            keys = [
                pa.repeat(batch["block"][row_idx], len(bounds) - 1),
                bucket_ids[bounds[:-1]],
            ]
            arrays = [
                to_list_array(ngrams.view(np.int64), bounds),
                to_list_array(counts.astype(np.int32), bounds),
            ]
            yield pa.record_batch(
                [*keys, *arrays], ["block", "bucket", "ngrams", "counts"]
            )

    schema = "block long, bucket long, ngrams array<long>, counts array<int>"
    return blocks_df.select("block", "lengths", "words").mapInArrow(
        explode_blocks, schema
    )


def build_count_table(ngrams_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum the ``counts`` per hash ``bucket``, keeping the ``ngrams`` that occur at least ``min_count`` times."""

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(rows[name]) for name in ("ngrams", "counts")}
        )
        totals = entries.group_by("ngrams", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        ngrams, counts = (totals[name].to_numpy() for name in ("ngrams", "counts_sum"))
        is_frequent = counts >= min_count
        bounds = np.append(
            np.arange(0, is_frequent.sum(), _NGRAMS_PER_TABLE_ROW), is_frequent.sum()
        )
        bucket_ids = pa.repeat(rows["bucket"][0], len(bounds) - 1)
        arrays = {
            "ngrams": to_list_array(ngrams[is_frequent], bounds),
            "counts": to_list_array(counts[is_frequent], bounds),
        }
        return pa.table({"bucket": bucket_ids, **arrays})

    return ngrams_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "bucket long, ngrams array<long>, counts array<long>"
    )


def join_counts(ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left-join exploded n-grams to a count table, returning ``totals`` per ``block`` and ``bucket`` (0 if unmatched)."""
    schema = "block long, bucket long, totals array<long>"
    arrow_schema = parse_arrow_schema(schema)

    def join_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(left["ngrams"]), value_set=pc.list_flatten(right["ngrams"])
        )
        totals = np.append(pc.list_flatten(right["counts"]).to_numpy(), 0)[
            indices.fill_null(-1).to_numpy()
        ]
        bounds = sizes_to_bounds(pc.list_value_length(left["ngrams"]).to_numpy())
        return pa.table(
            [left["block"], left["bucket"], to_list_array(totals, bounds)],
            schema=arrow_schema,
        )

    return (
        ngrams_df.groupBy("bucket")
        .cogroup(counts_df.groupBy("bucket"))
        .applyInArrow(join_bucket, schema)
    )


def _score_block(
    rows: pa.Table,
    joined: pa.Table,
    order: int,
    backoff_factor: float,
    corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    block = _WordBlock(rows, 0)
    joined = joined.sort_by("bucket")
    lengths = np.diff(block.bounds)
    context_counts = (corpus_words - lengths * leave_one_out)[block.owners]
    log_scores = -np.log(context_counts + 1)
    for n in range(1, order + 1):
        totals = pc.list_flatten(
            joined["totals"].filter(pc.equal(joined["order"], n))
        ).to_numpy()
        counts = block.counts_by_place(n, totals, leave_one_out)
        is_seen = counts > 0
        log_scores[block.words_before >= n - 1] += log(backoff_factor)
        log_scores[is_seen] = np.log(counts[is_seen] / context_counts[is_seen])
        context_counts = np.roll(counts, 1)
    doc_scores = sum_by_group(log_scores, block.bounds, np.float64)
    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "n_words": lengths,
            "log_score": doc_scores,
        }
    )


def _count_words(blocks_df: DataFrame) -> int:
    return blocks_df.agg(F.sum("n_words")).first()[0] or 0


def score_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff_factor: float = BACKOFF_FACTOR,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_words``, ``log_score`` (summed natural logs) and ``perplexity``.

    A word's score is the count of the longest known n-gram ending at that word divided by the count of its context,
    multiplied by ``backoff_factor`` for each longer n-gram that was not found. An out-of-vocabulary word backs off once
    more, to ``1 / (corpus word count + 1)``. N-grams do not cross document boundaries. Text is tokenised with
    ``texts.split_words``.

    Counts come from all of ``corpus``. If it is omitted, scoring is leave-one-out: each row is scored against all
    *other* rows of ``docs``, since a text would always match its own n-grams. Duplicate rows therefore contribute to
    each other's counts. Null and empty texts have no words, a score of 0 and a null perplexity. A text longer than
    ``block_words`` produces an oversized block. Ids may be null, other columns are ignored, and empty input returns
    empty output.
    """
    spark = docs.sparkSession
    leave_one_out = corpus is None
    with ExitStack() as stack:
        blocks_df = stack.enter_context(stage_word_blocks(docs, block_words))
        corpus_df = (
            blocks_df
            if leave_one_out
            else stack.enter_context(stage_word_blocks(corpus, block_words))
        )
        corpus_words = _count_words(corpus_df)
        total_words = (
            corpus_words if leave_one_out else corpus_words + _count_words(blocks_df)
        )
        buckets = max(get_shuffle_partitions(spark), ceil(total_words / block_words))

        def stage_ngram_counts(n: int) -> DataFrame:
            ngrams_df = explode_ngrams(blocks_df, n, buckets)
            # A singleton n-gram appears in no other row, so pruning it does not affect leave-one-out scores.
            counts_df = (
                build_count_table(ngrams_df, 2)
                if leave_one_out
                else build_count_table(explode_ngrams(corpus_df, n, buckets))
            )
            # Clean up each order's shuffle files before the next order writes its own.
            with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
                return stack.enter_context(
                    staged(
                        join_counts(ngrams_df, counts_df), **_SMALL_ROW_GROUP_OPTIONS
                    )
                )

        def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_block(
                block, counts, order, backoff_factor, corpus_words, leave_one_out
            )

        joined_df = union_all(
            stage_ngram_counts(n).withColumn("order", F.lit(n))
            for n in range(1, order + 1)
        )
        cogrouped = blocks_df.groupBy("block").cogroup(joined_df.groupBy("block"))
        scores_df = materialize_as_parquet(
            cogrouped.applyInArrow(
                score_group, "doc_id long, n_words long, log_score double"
            )
        )
    return scores_df.withColumn(
        "perplexity", F.exp(-F.try_divide("log_score", "n_words"))
    )
