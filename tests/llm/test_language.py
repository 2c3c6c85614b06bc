"""Test language identification, including cross-parsing against brute force and edge-case rows."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rooftree.llm.language import (
    CrossParser,
    LanguageModel,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

WORDS_BY_LANGUAGE = {
    "en": "the house and more words with another text same row twice over under that without".split(),
    "de": "das haus und mehr wörter mit einem schönen garten hinter großen bäumen".split(),
    "ru": "дом и сад больше слов с другим текстом за большими деревьями".split(),
}


@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=60))
def test_phrase_count_matches_greedy_longest_match_parse(exemplar, text):
    n_phrases = start = 0
    while start < len(text):
        start = max(
            (
                end
                for end in range(start + 1, len(text) + 1)
                if text[start:end] in exemplar
            ),
            default=start + 1,
        )
        n_phrases += 1
    padded = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert CrossParser(exemplar.encode()).count_phrases(padded).tolist() == [n_phrases]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(1)
    rows = [
        (n, generate_text(rng, WORDS_BY_LANGUAGE[lang], 60), lang)
        for n, lang in enumerate(["en"] * 300 + ["de"] * 20 + ["ru"] * 2)
    ]
    invalid_rows = [
        (None, "no id", "xx"),
        (900, None, "yy"),
        (901, "no label", None),
        (902, "123", "zz"),
    ]
    training_df = with_conflicting_columns(
        create_documents_df(spark, rows + invalid_rows, "lang string")
    )
    return train_language_model(
        training_df, rows_per_language=30, exemplar_letters=4000
    )


def test_training_caps_exemplar_size_and_ignores_invalid_rows(model):
    assert (
        set(model.exemplars) == set(WORDS_BY_LANGUAGE)
        and 4000 <= len(model.exemplars["en"]) < 4100
    )


def test_predicts_language_of_unseen_documents_from_full_text(model):
    rng = Random(2)
    texts = [generate_text(rng, words, 12) for words in WORDS_BY_LANGUAGE.values()]
    texts.append(
        f"{generate_text(rng, WORDS_BY_LANGUAGE['en'], 3000)} {generate_text(rng, WORDS_BY_LANGUAGE['de'], 9000).upper()}"
    )
    languages, scores, _ = model.predict(pa.array(texts))
    assert languages.to_pylist() == [*WORDS_BY_LANGUAGE, "de"] and scores.min() > 0.99


@pytest.mark.parametrize(
    "learned", [["en"], ["en", "de"]], ids=["one language", "two languages"]
)
def test_rejects_texts_in_unknown_languages(spark, model, learned):
    rng = Random(3)
    subset_model = LanguageModel(
        {language: model.exemplars[language] for language in learned}
    )
    noise = "".join(rng.choices(f"{ascii_lowercase}   ", k=2000))
    mostly_english = f"{generate_text(rng, WORDS_BY_LANGUAGE['en'], 60)} {generate_text(rng, WORDS_BY_LANGUAGE['ru'], 5)}"
    texts = [
        generate_text(rng, WORDS_BY_LANGUAGE["en"], 20),
        mostly_english,
        noise,
        *(generate_text(rng, WORDS_BY_LANGUAGE["ru"], n) for n in (3, 5000)),
    ]
    assert set(subset_model.predict(pa.array(texts))[0].to_pylist()) <= set(learned)
    assert_rows_equal(
        filter_by_language(
            create_documents_df(spark, list(enumerate(texts))), subset_model
        ),
        list(enumerate(texts[:2])),
    )


def test_small_exemplar_does_not_reject_short_matches():
    assert LanguageModel({"en": "a small text "}).predict(
        pa.array(["some other words"])
    )[1].tolist() == [1.0]


def test_ties_are_broken_alphabetically():
    languages, scores, _ = LanguageModel({"b": "same ", "a": "same "}).predict(
        pa.array(["same"])
    )
    assert (languages.to_pylist(), scores.tolist()) == (["a"], [0.5])


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    predictions = identify_language(docs, model)
    rows = predictions.collect()
    assert_rows_equal(
        [(row.doc_id, row.text, row.results) for row in rows],
        [(*row, "results") for row in EDGE_CASE_ROWS],
    )
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (WORDS_BY_LANGUAGE if has_letters else ["und"])
            and (row.score > 0) == has_letters
        )
    english_docs = filter_by_language(
        docs.filter("doc_id IS DISTINCT FROM 5"), model, ["en"]
    )
    assert_rows_equal(english_docs, docs.filter("text RLIKE '^[a-z]'"))
    assert get_physical_plan(english_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(english_docs)


def test_empty_input_and_empty_training_set(spark, model):
    empty_df = create_documents_df(spark, [], "lang string")
    assert identify_language(empty_df, model).collect() == []
    empty_model = train_language_model(empty_df)
    assert empty_model.predict(pa.array(["words"]))[0].to_pylist() == ["und"]
    assert_rows_equal(
        filter_by_language(
            create_documents_df(spark, [(1, "é"), (2, "12"), (3, None)]), empty_model
        ),
        [(1, "é")],
    )
