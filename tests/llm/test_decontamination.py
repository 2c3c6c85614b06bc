"""Test benchmark decontamination against a brute-force search."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rooftree.llm import decontamination
from rooftree.llm.decontamination import (
    BenchmarkIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_overlaps,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    texts: list, items: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return the word count, contaminated word count and matching benchmark item IDs for each text."""
    ids_by_ngram, results = {}, []
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for words in map(words_of, texts):
        spans = [
            (start, start + size)
            for size in set(map(len, ids_by_ngram))
            for start in range(len(words) - size + 1)
        ]
        hits = [
            (start, end) for start, end in spans if words[start:end] in ids_by_ngram
        ]
        matched_ids = {
            str(item_id)
            for start, end in hits
            for item_id in ids_by_ngram[words[start:end]]
            if item_id is not None
        }
        results.append(
            (
                len(words),
                len({position for hit in hits for position in range(*hit)}),
                sorted(matched_ids),
            )
        )
    return results


def generate_random_case() -> tuple[list[str], list[tuple]]:
    rng = Random(1)
    vocabulary = ["a", "B,", "é", "É", "c-d", "7"]
    items = [
        (i % 25, generate_text(rng, vocabulary, rng.randint(3, 9))) for i in range(30)
    ]
    return [
        generate_text(rng, [*vocabulary, "unknown"], rng.randint(0, 40))
        for _ in range(150)
    ], items


@pytest.mark.parametrize("limit", [10**6, 300], ids=["one broadcast", "several passes"])
def test_overlaps_match_brute_force(spark, limit):
    texts, items = generate_random_case()
    items += [
        (None, "same ROW twice"),
        (90, None),
        (91, "?!"),
        (92, "日本語"),
        (93, "the very end"),
    ]
    rows = [
        *enumerate(texts, 100),
        *EDGE_CASE_ROWS[:-1],
        (99, f"{LONG_TEXT} the very END"),
    ]
    overlaps = find_overlaps(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_df(spark, items, ITEMS_SCHEMA),
        5,
        limit,
    )
    expected = brute_force_contamination([text for _, text in rows], items, 5)
    assert_rows_equal(
        overlaps.select("doc_id", "row", "n_words", "n_hit", "item_ids"),
        [(doc_id, "row", *result) for (doc_id, _), result in zip(rows, expected)],
    )
    assert ("Join" in get_physical_plan(overlaps)) == (limit == 300)


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    texts, items = generate_random_case()

    def scan_texts() -> tuple:
        index = BenchmarkIndex(
            [str(item_id) for item_id, _ in items],
            pa.array([text for _, text in items]),
            5,
        )
        return index.scan(pa.array(texts))[1:]

    expected = scan_texts()
    monkeypatch.setattr(
        decontamination, "extend_hashes", lambda hashes, words: words % np.uint64(2)
    )
    assert scan_texts() == expected


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "Ärger: One two, THREE! and one two three four. Ende"),
        (2, "one two and three"),
        (3, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = create_df(spark, [(1, "one two three four")], ITEMS_SCHEMA)
    cleaned = remove_contaminated_spans(docs, benchmark, 3)
    assert cleaned.columns == docs.columns
    assert_rows_equal(
        cleaned.select("doc_id", "text"), [(1, "Ärger: ! and . Ende"), *rows[1:]]
    )
    assert_rows_equal(drop_contaminated(docs, benchmark, 3), docs.filter("doc_id > 1"))


def test_empty_tables(spark):
    assert (
        find_overlaps(
            create_documents_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    overlaps = find_overlaps(
        create_documents_df(spark, [(1, "a b"), (2, None)]),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    assert_rows_equal(overlaps, [(1, "a b", 2, 0, [], []), (2, None, 0, 0, [], [])])
