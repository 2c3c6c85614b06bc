"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Each task looks up the n-grams of its documents and
verifies every candidate word by word, so hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.texts import (
    extend_hashes,
    to_list_array,
    owners,
    concat_ranges,
    split_words,
)
from rooftree.llm.workers import sanitised_text, with_text_results
from rooftree.operators.joins import skew_join
from rooftree.operators.rows import union_all
from rooftree.sources.scratch import materialize_as_parquet

WINDOW_WORDS = 10

# Maximum benchmark text size per broadcast. The resulting index is about ten times as large.
MAX_BROADCAST_TEXT_BYTES = 8 * 1024**2

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans")

_SPANS_TYPE = (
    "array<struct<start_word: int, end_word: int, start_byte: int, end_byte: int>>"
)


def _hash_windows(word_ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = extend_hashes(hashes, word_ids[starts + offset].astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows (n-grams) of one length, sorted by hash, with their word ids and the items containing each."""

    hashes: np.ndarray
    words: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def build(
        cls,
        word_ids: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ) -> "_WindowSet":
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        hashes = _hash_windows(word_ids, starts, length)
        order = np.lexsort([*windows.T, hashes])
        windows = windows[order]
        group_starts = np.flatnonzero(np.diff(windows, axis=0, prepend=-1).any(axis=1))
        return cls(
            hashes[order][group_starts],
            windows[group_starts],
            item_indices[order],
            np.append(group_starts, len(order)),
        )

    def find(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions that match a window in the set, and the index of each matching window."""
        length = self.words.shape[1]
        hashes = _hash_windows(word_ids, starts, length)
        lower_bounds = np.searchsorted(self.hashes, hashes)
        is_candidate = self.hashes.take(lower_bounds, mode="clip") == hashes
        window_indices, bounds = concat_ranges(
            lower_bounds[is_candidate],
            np.searchsorted(self.hashes, hashes[is_candidate], "right"),
        )
        starts = starts[is_candidate][owners(bounds)]
        is_match = (
            word_ids[starts[:, None] + np.arange(length)] == self.words[window_indices]
        ).all(axis=1)
        return starts[is_match], window_indices[is_match]

    def items_of(self, window_indices: np.ndarray) -> np.ndarray:
        window_indices = np.unique(window_indices)
        return np.unique(
            self.items[
                concat_ranges(
                    self.item_bounds[window_indices],
                    self.item_bounds[window_indices + 1],
                )[0]
            ]
        )


class BenchmarkIndex:
    """An n-gram index over benchmark items, with words dictionary-encoded against the items' vocabulary."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window_words: int):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._sets = {}
        window_lengths = np.minimum(np.diff(words.bounds), window_words)
        for length in np.unique(window_lengths[window_lengths > 0]):
            item_indices = np.flatnonzero(window_lengths == length)
            starts, bounds = concat_ranges(
                words.bounds[item_indices], words.bounds[item_indices + 1] - length + 1
            )
            self._sets[length] = _WindowSet.build(
                encoded.indices.to_numpy(), starts, item_indices[owners(bounds)], length
            )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]], pa.Array]:
        """Return each text's word count, matching item ids and spans of matched words."""
        words = split_words(texts)
        word_ids = (
            pc.index_in(words.values, value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        text_indices = owners(words.bounds)
        positions = np.arange(len(word_ids))
        # A window cannot extend past an out-of-vocabulary word or the end of its text.
        stops = np.minimum.accumulate(
            np.where(word_ids < 0, positions, words.bounds[text_indices + 1])[::-1]
        )[::-1]
        is_match = np.zeros(len(word_ids), bool)
        item_ids = [set() for _ in range(len(texts))]
        for length, window_set in self._sets.items():
            starts, window_indices = window_set.find(
                word_ids, np.flatnonzero(stops - positions >= length)
            )
            is_match[starts[:, None] + np.arange(length)] = True
            matched_texts, first_indices = np.unique(
                text_indices[starts], return_index=True
            )
            for text_index, (start, end) in zip(
                matched_texts, pairwise([*first_indices, len(starts)])
            ):
                item_ids[text_index].update(
                    self._item_ids[i]
                    for i in window_set.items_of(window_indices[start:end])
                )
        run_labels = np.where(is_match, text_indices, -1)
        first_indices = np.flatnonzero(
            is_match & (np.diff(run_labels, prepend=-1) != 0)
        )
        last_indices = np.flatnonzero(is_match & (np.diff(run_labels, append=-1) != 0))
        text_offsets = words.bounds[text_indices[first_indices]]
        spans = pa.StructArray.from_arrays(
            [
                first_indices - text_offsets,
                last_indices + 1 - text_offsets,
                words.starts[first_indices],
                words.ends[last_indices],
            ],
            ["start_word", "end_word", "start_byte", "end_byte"],
        )
        span_lists = to_list_array(spans, np.searchsorted(first_indices, words.bounds))
        return (
            np.diff(words.bounds),
            [sorted(ids - {None}) for ids in item_ids],
            span_lists,
        )


def _scan(rows: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    table = items.toArrow()
    index = BenchmarkIndex(
        table["item_id"].to_pylist(), table["text"].combine_chunks(), window_words
    )
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    schema = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"
    return with_text_results(
        rows, lambda texts: broadcast_index.value.scan(texts), schema
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = F.struct(
            last.start_word.alias("start_word"),
            F.greatest(last.end_word, span.end_word).alias("end_word"),
            last.start_byte.alias("start_byte"),
            F.greatest(last.end_byte, span.end_byte).alias("end_byte"),
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.start_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_span)


def _scan_in_passes(
    rows: DataFrame, shards: Iterator[DataFrame], window_words: int
) -> DataFrame:
    """Scan once per benchmark shard. Matches from all but the first shard are materialised, deduplicated by text."""
    digest = F.sha2(sanitised_text(), 256).alias("digest")
    first_shard = next(shards)
    scans = (
        _scan(rows.select("text"), shard, window_words).filter(F.size("spans") > 0)
        for shard in shards
    )
    matches = union_all(
        materialize_as_parquet(scan.select(digest, "item_ids", "spans").distinct())
        for scan in scans
    )
    matches_by_digest = matches.groupBy("digest").agg(
        *(F.flatten(F.collect_list(c)).alias(f"more_{c}") for c in matches.columns[1:])
    )
    joined = skew_join(
        _scan(rows, first_shard, window_words).select("*", digest),
        matches_by_digest,
        ["digest"],
        "left",
    )
    return joined.withColumns(
        {
            "item_ids": F.coalesce(
                F.sort_array(F.array_union("item_ids", "more_item_ids")), "item_ids"
            ),
            "spans": F.coalesce(_merge_spans(F.concat("spans", "more_spans")), "spans"),
        }
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``RESULT_COLUMNS`` with the text and the original row, which is nested in a ``row`` struct."""
    items = benchmark.select(F.col("item_id").cast("string"), sanitised_text())
    benchmark_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    ).first()[0]
    num_shards = ceil((benchmark_bytes or 1) / max_broadcast_bytes)
    rows = docs.select(F.struct("*").alias("row"), "text")
    if num_shards == 1:
        overlaps = _scan(rows, items, window_words)
    else:
        shards = (
            items.filter(F.pmod(F.xxhash64(*items.columns), num_shards) == shard_id)
            for shard_id in range(num_shards)
        )
        overlaps = _scan_in_passes(rows, shards, window_words)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    return overlaps.withColumn("n_hit", n_hit)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each row with its n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and punctuation. A word matches if it is part of an occurrence of a window. ``n_words`` and ``n_hit``
    count total and matched words, ``item_ids`` lists the matching items as sorted, distinct strings, and ``spans``
    holds the runs of matched words as end-exclusive word and UTF-8 byte offsets.

    Null texts have zero words. Items without words match nothing; items with a null id match but are omitted from
    ``item_ids``. Long texts are not truncated, duplicate rows are each annotated, existing result columns are
    overwritten, and empty input yields empty output. No shuffle is needed unless the benchmark text exceeds
    ``max_broadcast_bytes``, in which case it is broadcast in shards of about that size, with one scan per shard.
    """
    conflicting_columns = [
        name for name in docs.columns if name.lower() in RESULT_COLUMNS
    ]
    overlaps = _compute_overlaps(
        docs.drop(*conflicting_columns), benchmark, window_words, max_broadcast_bytes
    )
    return overlaps.select("row.*", *RESULT_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows that overlap the benchmark (see ``find_overlaps``) and return the rest unchanged."""
    return (
        _compute_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def _remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_from_text(content: bytes, spans: list[dict]) -> str:
        starts = [0, *(span["end_byte"] for span in spans)]
        ends = [*(span["start_byte"] for span in spans), None]
        return b"".join(content[start:end] for start, end in zip(starts, ends)).decode()

    rows = zip(contents.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [content and remove_from_text(content, spans) for content, spans in rows],
        pa.string(),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_overlaps`` from ``text``, preserving all rows, other columns and null texts."""
    # Only contaminated texts are sent to the Python workers a second time.
    contaminated_text = F.when(F.col("n_hit") > 0, sanitised_text().cast("binary"))
    cleaned_text = F.coalesce(
        F.arrow_udf(_remove_spans, "string")(contaminated_text, "spans"), "text"
    )
    overlaps = _compute_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
    return overlaps.withColumn(
        "row", F.col("row").withField("text", cleaned_text)
    ).select("row.*")
