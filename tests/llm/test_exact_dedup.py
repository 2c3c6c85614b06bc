"""Test exact deduplication against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rooftree.llm import exact_dedup
from rooftree.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_sorted_runs,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((10, LONG_TEXT.replace(" ", "\t ")), (11, LONG_TEXT + "!")),
    *((12, "a b"), (13, " a b"), (14, "A b"), (15, "a\u00a0b")),
    *((5000 - n, "hot\r\n text" if n % 2 else "hot text") for n in range(600)),
    *((None, "hot text"), (4401, "hot text")),
    *((100 + n, f"{'a shared beginning ' * 9}{n % 700}") for n in range(1200)),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["real keys", "colliding keys"]
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_text_key", lambda content: F.length(content) % 2
        )
    assert_rows_equal(
        find_exact_duplicates(
            with_conflicting_columns(create_documents_df(spark, ROWS))
        ),
        brute_force_dedup(ROWS),
    )


def test_shuffles_once_without_skew_from_duplicates_or_common_prefixes(spark):
    runs = assign_sorted_runs(create_documents_df(spark, ROWS))
    assert get_physical_plan(runs).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(runs)
    assert max(Counter(row.range for row in runs.collect()).values()) < len(ROWS) / 10


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    rows = [
        (3, "a b"),
        *[(2, "a\n b")] * 2,
        (2, "c"),
        (None, "c"),
        (None, "d"),
        (7, ""),
        (6, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(2, "a\n b"), (2, "c"), (None, "d"), (6, None)],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
