"""Tests for the factorisation machine: linear-time scoring, learned feature interactions and edge cases."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rooftree.llm.quality import (
    FactorisationMachine,
    Features,
    train_quality_model,
    sigmoid,
    score_quality,
)
from tests.compare import assert_rows_equal
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.tables import create_df


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    model = FactorisationMachine()
    model.parameters[:] = np.random.default_rng(1).normal(
        0, 0.1, model.parameters.shape
    )
    features = Features.extract(
        pa.array(["One two, two three!\nfour", ""]), pa.array([["site=a"], []])
    )
    for index, score in enumerate(model.score(features)):
        row = features.take(np.array([index]))
        terms = model.parameters[row.ids] * row.values[:, None]
        margin = terms[:, 0].sum() + sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert score == pytest.approx(sigmoid(margin), rel=1e-5)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a b", "", "b b\nb b", "?!"]
    batch_features = Features.extract(pa.array(texts), pa.array([["t"]] * len(texts)))
    for index, text in enumerate(texts):
        single = Features.extract(pa.array([text]), pa.array([["t"]]))
        batched = batch_features.take(np.array([index]))
        assert np.array_equal(single.ids, batched.ids) and np.array_equal(
            single.values, batched.values
        )


def test_learns_word_metadata_interaction_and_scores_edge_case_rows(spark):
    rng = Random(1)
    # Each word is labelled positive on one site and negative on the other (XOR), which no linear model can express.
    rows = [
        (100 + n, rng.choice(["red", "tan"]), rng.choice(["a", None]))
        for n in range(400)
    ]
    labels = [
        (doc_id, int((text == "red") == (site == "a"))) for doc_id, text, site in rows
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, *((*row, "b") for row in EDGE_CASE_ROWS)], "site string"
        )
    )
    labels_df = create_df(
        spark,
        [*labels[:300], (None, 1), (1, None), (2, 7), (-5, 0), (4, 1)],
        "doc_id long, label int",
    )
    scored_rows = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, ["site"], rows_per_label=100)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert all(abs(scores[doc_id] - label) < 0.1 for doc_id, label in labels[300:])
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.tags == "tags" for row in scored_rows)


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = create_documents_df(spark, [])
    model = train_quality_model(
        empty_df, create_df(spark, [], "doc_id long, label int")
    )
    assert score_quality(empty_df, model).collect() == []
    assert_rows_equal(
        score_quality(create_documents_df(spark, [(1, None)]), model), [(1, None, 0.5)]
    )
