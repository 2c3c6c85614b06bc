"""Toxicity scoring using an SVM with a string subsequence kernel, trained on labelled sentences.

Each sentence is a bag of terms and takes its maximum term score, as in the multiple-instance SVM of Andrews et al.
(2002). A document takes its maximum sentence score, so a single insult is not diluted by a long text. The kernel
tolerates inserted and missing letters. Punctuation inside a word is ignored and spaced-out letters are joined.
"""

from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.sampling import filter_binary_labels, sample_by_label
from rooftree.llm.subsequences import (
    NUM_SUBSEQUENCES,
    NystroemApproximation,
    project_terms,
)
from rooftree.llm.texts import (
    WORD_SEPARATOR,
    WordCache,
    fold_letters,
    to_list_array,
    owners,
    concat_ranges,
    to_string_array,
)
from rooftree.llm.workers import WorkerCachedModel, with_text_results
from rooftree.operators.joins import skew_join
from rooftree.sources.scratch import staged, materialize_as_parquet

# Longer words are split into sliding windows of this length with 50% overlap.
MAX_TERM_LETTERS = 16

_SENTENCE_END_PATTERN = r"(?<=\S\S[.!?])\s+|\n"

# Margin of a term with no similarity to any Nystroem landmark, and of a text with no terms.
NEUTRAL_MARGIN = -1.0
SCORE_STEEPNESS = 4.0

STEM_LENGTHS = range(4, 8)
TOP_CUES_PER_TEXT = 3

SVM_COST = 1.0
MINING_ROUNDS = 3
HARD_TERMS_PER_ROUND = 3000


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised terms and their per-text bounds. Consecutive single letters are merged into one word."""
    letters, bounds = fold_letters(texts)
    separators = np.flatnonzero(letters == WORD_SEPARATOR)
    is_single_letter = np.diff(separators, prepend=-1) == 2
    text_idx = owners(np.searchsorted(separators, bounds))
    ends_word = ~(
        is_single_letter
        & np.roll(is_single_letter, -1)
        & (np.diff(text_idx, append=-1) == 0)
    )
    word_bounds = np.append(0, (separators - np.arange(len(separators)))[ends_word])
    stride = MAX_TERM_LETTERS // 2
    terms_per_word = np.maximum((np.diff(word_bounds) - 1) // stride, 1)
    window_idx, term_bounds = concat_ranges(
        np.zeros_like(terms_per_word), terms_per_word
    )
    word_idx = owners(term_bounds)
    starts = word_bounds[word_idx] + stride * window_idx
    letter_idx, letter_bounds = concat_ranges(
        starts, np.minimum(starts + MAX_TERM_LETTERS, word_bounds[word_idx + 1])
    )
    terms = to_string_array(
        letters[letters != WORD_SEPARATOR][letter_idx], letter_bounds
    )
    return terms, term_bounds[np.searchsorted(separators[ends_word], bounds)]


@dataclass(frozen=True)
class ToxicityModel(WorkerCachedModel):
    """The SVM weight vector, mapped back from the Nystroem feature space to one weight per subsequence."""

    direction: np.ndarray

    @cached_property
    def _remembered(self) -> WordCache:
        return WordCache()

    def _term_margins(self, terms: pa.Array) -> pa.Array:
        return pa.array(project_terms(terms, self.direction) + NEUTRAL_MARGIN)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum term margin for each text, floored at ``NEUTRAL_MARGIN``."""
        terms, bounds = split_terms(texts)
        max_margins = np.full(len(texts), NEUTRAL_MARGIN)
        np.maximum.at(
            max_margins,
            owners(bounds),
            self._remembered.apply(self._term_margins, terms).to_numpy(),
        )
        return max_margins


def fit_svm(features: np.ndarray, targets: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the L2-regularised squared hinge loss, using Newton's method."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs
            @ np.maximum(1 - targets * (features @ weights + NEUTRAL_MARGIN), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = targets * (features @ weights + NEUTRAL_MARGIN) <= 1
        weighted_features = features[is_support].T * costs[is_support]
        hessian = np.eye(len(weights)) + weighted_features @ features[is_support]
        newton_weights = np.linalg.solve(
            hessian, weighted_features @ (targets[is_support] - NEUTRAL_MARGIN)
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(6)
            ),
            key=objective,
        )
        if objective(best_weights) > 0.999 * objective(weights):
            return best_weights
        weights = best_weights


def fit_term_classifier(
    toxic: pa.Table, clean: pa.Table, num_landmarks: int
) -> ToxicityModel:
    """Fit an SVM that separates toxic from clean terms. Both tables have a ``term`` column, sorted by ``count`` descending.

    Most clean terms are far from any toxic term and cannot be support vectors, so training uses hard negative mining.
    It starts with the most frequent clean terms, and each round adds those the previous model scored highest. The
    hardest negatives are also used as Nystroem landmarks, alongside the toxic terms.
    """
    if not len(toxic):
        return ToxicityModel(np.zeros(NUM_SUBSEQUENCES, np.float32))
    toxic_landmarks = toxic["term"][: num_landmarks // 2]
    landmarks_per_round = (num_landmarks - len(toxic_landmarks)) // MINING_ROUNDS
    hard_negatives = np.arange(min(len(clean), HARD_TERMS_PER_ROUND))
    clean_landmarks = np.zeros(0, np.int64)
    for round_number in range(MINING_ROUNDS + 1):
        nystroem = NystroemApproximation(
            pa.concat_arrays(
                [*toxic_landmarks.chunks, *clean["term"].take(clean_landmarks).chunks]
            )
        )
        train = pa.concat_tables([toxic, clean.take(hard_negatives)])
        targets = np.where(np.arange(len(train)) < len(toxic), 1, -1)
        weights = fit_svm(
            nystroem.embed(train["term"].combine_chunks()),
            targets,
            SVM_COST * train["count"].to_numpy(),
        )
        direction = nystroem.unfold(weights)
        if round_number < MINING_ROUNDS:
            scores = project_terms(clean["term"].combine_chunks(), direction)
            hardest = np.argsort(-scores, kind="stable")[:HARD_TERMS_PER_ROUND]
            hard_negatives = np.union1d(hard_negatives, hardest)
            clean_landmarks = np.append(
                clean_landmarks,
                hardest[~np.isin(hardest, clean_landmarks)][:landmarks_per_round],
            )
    return ToxicityModel(direction)


def _signed_log_likelihood_ratio(
    toxic: Column, total: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against ``base_rate``, negated if the rate is lower."""

    def log_ratio_term(count: Column, rate: float) -> Column:
        return F.when(count > 0, count * F.log(count / total / rate)).otherwise(0.0)

    return F.signum(toxic / total - base_rate) * (
        log_ratio_term(toxic, base_rate) + log_ratio_term(total - toxic, 1 - base_rate)
    )


def _explode_cues(terms: DataFrame) -> DataFrame:
    """Explode each row into one row per ``cue``: the term itself and its stems, marked with a trailing hyphen."""
    term = F.col("term")
    stems = (
        F.when(F.length(term) > size, F.concat(term.substr(1, size), F.lit("-")))
        for size in STEM_LENGTHS
    )
    return terms.withColumn("cue", F.explode(F.array(term, *stems))).dropna(
        subset="cue"
    )


def find_candidate_toxic_terms(occurrences: DataFrame) -> DataFrame:
    """Return the terms that occur in more toxic than clean texts, each with its ``best`` cue.

    The best cue is the term itself if its association with the label is significant after correcting for the number of
    cues tested. Otherwise it may be a stem, which pools evidence across rare variants of the same insult.
    """
    doc_cues = _explode_cues(occurrences).select("doc_id", "label", "cue").distinct()
    counts = materialize_as_parquet(
        doc_cues.groupBy("cue").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("total")
        )
    )
    num_cues, num_toxic, total = (
        counts.agg(F.count("*"), F.sum("toxic"), F.sum("total")).fillna(0).first()
    )
    evidence = _signed_log_likelihood_ratio(
        F.col("toxic"), F.col("total"), (num_toxic + 1) / (total + 2)
    ).alias("evidence")
    candidate_cues = counts.filter(2 * F.col("toxic") > F.col("total")).select(
        "cue", evidence
    )
    terms = candidate_cues.filter(~F.col("cue").endswith("-")).select(
        F.col("cue").alias("term")
    )
    is_significant = (F.col("cue") == F.col("term")) & (
        F.col("evidence") >= log(num_cues + 1)
    )
    best_cue = F.max(F.struct(is_significant.alias("beyond_chance"), "evidence", "cue"))
    return (
        skew_join(_explode_cues(terms), candidate_cues, ["cue"], "inner")
        .groupBy("term")
        .agg(best_cue.alias("best"))
    )


def label_sentences(occurrences: DataFrame) -> DataFrame:
    """Return the toxic sentences and the ``term`` that flagged each, given rows of doc_id, label, sentence and term.

    A label may apply to a text with many sentences. Every sentence in a clean text is clean. In a toxic text, a
    sentence is toxic if it contains the text's top-ranked cue, or one of the next few if that cue is significant. The
    rank cutoff excludes harmless words shared by near-duplicates of the same toxic text.
    """
    sentences = (
        skew_join(
            occurrences.filter(F.col("label") == 1),
            find_candidate_toxic_terms(occurrences),
            ["term"],
            "inner",
        )
        .groupBy("doc_id", "sentence")
        .agg(F.max(F.struct("best", "term")).alias("worst"))
        .withColumn(
            "rank",
            F.dense_rank().over(
                Window.partitionBy("doc_id").orderBy(F.desc("worst.best"))
            ),
        )
    )
    max_rank = F.when(F.col("worst.best.beyond_chance"), TOP_CUES_PER_TEXT).otherwise(1)
    return sentences.filter(F.col("rank") <= max_rank).select(
        "doc_id", "sentence", "worst.term"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    max_terms: int = 250_000,
    num_landmarks: int = 384,
) -> ToxicityModel:
    """Train on the sentences of at most ``rows_per_label`` texts per class (``label`` 0 and 1).

    ``labels`` has columns ``doc_id`` and ``label``; other label values and nulls are ignored. A labelled text may be a
    single sentence or a whole document, and duplicates count once. Sentences are labelled in Spark, then at most
    ``max_terms`` of the most frequent terms per class are collected to the driver to fit the SVM.
    """

    def collect_top_terms(df: DataFrame) -> pa.Table:
        return (
            df.groupBy("term")
            .count()
            .orderBy(F.desc("count"), F.xxhash64("term"))
            .limit(max_terms)
            .toArrow()
        )

    sample = sample_by_label(
        docs.select("doc_id", "text"), filter_binary_labels(labels), rows_per_label
    )
    texts = sample.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id"))
    sentences = texts.select(
        "doc_id",
        "label",
        F.posexplode(F.split("text", _SENTENCE_END_PATTERN)).alias("sentence", "text"),
    )
    tokenized = with_text_results(
        sentences,
        lambda batch: [to_list_array(*split_terms(batch))],
        "terms array<string>",
    )
    occurrences = tokenized.select(
        "doc_id",
        "label",
        "sentence",
        F.explode(F.array_distinct("terms")).alias("term"),
    )
    with staged(occurrences) as terms:
        return fit_term_classifier(
            collect_top_terms(label_sentences(terms)),
            collect_top_terms(terms.filter(F.col("label") == 0)),
            num_landmarks,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the SVM ``margin`` and a ``score`` between 0 and 1 to every row, using the full text without truncation.

    A margin of 0 maps to a score of 0.5. Null texts and texts without letters get the neutral margin and a score of
    0.018, as does every text if the model was trained without toxic labels. Duplicate rows are each scored, existing
    columns with these names are overwritten, and empty input returns an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    with_margins = with_text_results(
        docs, lambda texts: [model_bc.value.margins(texts)], "margin double"
    )
    return with_margins.withColumn(
        "score", 1 / (1 + F.exp(-SCORE_STEEPNESS * F.col("margin")))
    )
