"""Test Stupid Backoff scoring against a recursive reference implementation."""

from collections import Counter
from math import exp, log
from random import Random

from rooftree.llm.backoff import (
    build_count_table,
    explode_ngrams,
    join_counts,
    score_backoff,
    stage_word_blocks,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import words_of

VOCABULARY = ["the"] * 15 + [f"W{i}," for i in range(30)]


def count_ngrams(text: str | None, order: int) -> Counter:
    """Count all n-grams up to the given order. The empty n-gram holds the total word count."""
    words = words_of(text)
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_scores(
    rows: list[tuple], corpus: list[tuple] | None, order: int
) -> list[tuple]:
    corpus_counts = Counter()
    for _, text in rows if corpus is None else corpus:
        corpus_counts.update(count_ngrams(text, order))

    def score_ngram(ngram: tuple, doc_counts: Counter) -> float:
        count = corpus_counts[ngram] - doc_counts[ngram]
        if not ngram:
            return 1 / (count + 1)
        return (
            count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:], doc_counts)
        )

    results = []
    for doc_id, text in rows:
        words, doc_counts = words_of(text), (
            count_ngrams(text, order) if corpus is None else Counter()
        )
        log_score = sum(
            (
                log(score_ngram(words[max(end - order, 0) : end], doc_counts))
                for end in range(1, len(words) + 1)
            ),
            0.0,
        )
        results.append(
            (
                doc_id,
                len(words),
                log_score,
                exp(-log_score / len(words)) if words else None,
            )
        )
    return results


def generate_random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (100 + i, generate_text(rng, VOCABULARY, rng.randint(0, 60)))
        for i in range(120)
    ]


def test_leave_one_out_scores_match_brute_force(spark):
    rows = [*EDGE_CASE_ROWS, *generate_random_rows(1)]
    scores = score_backoff(
        with_conflicting_columns(create_documents_df(spark, rows)), block_words=500
    )
    assert_rows_equal(scores, brute_force_scores(rows, None, 3))


def test_reference_corpus_scores_match_brute_force(spark):
    rows = [*EDGE_CASE_ROWS[:-1], *generate_random_rows(2)]
    corpus = generate_random_rows(3)
    assert_rows_equal(
        score_backoff(
            create_documents_df(spark, rows),
            create_documents_df(spark, corpus),
            order=4,
        ),
        brute_force_scores(rows, corpus, 4),
    )


def test_empty_tables(spark):
    rows = [(1, "a b"), (2, None)]
    empty_df = create_documents_df(spark, [])
    assert score_backoff(empty_df, order=1).collect() == []
    assert_rows_equal(
        score_backoff(create_documents_df(spark, rows), empty_df, order=2),
        brute_force_scores(rows, [], 2),
    )


def test_hot_ngram_is_shuffled_once_per_block_and_join_reuses_exchange(spark):
    with stage_word_blocks(
        create_documents_df(spark, [(doc_id, "the " * 100) for doc_id in range(50)]),
        block_words=1000,
    ) as blocks:
        exploded = explode_ngrams(blocks, 2, buckets=8)
        joined = join_counts(exploded, build_count_table(exploded))
        assert [row.totals for row in joined.collect()] == [[50 * 99]] * blocks.count()
        assert "ReusedExchange" in get_physical_plan(joined)
