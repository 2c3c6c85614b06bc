"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's exemplar (its reference text), using
a suffix automaton that takes one transition per letter. Fewer phrases indicate a better match.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.sampling import sample_by_label
from rooftree.llm.texts import (
    ALPHABET_SIZE,
    sizes_to_bounds,
    fold_letters,
    concat_ranges,
    to_string_array,
    sum_by_group,
    translate,
)
from rooftree.llm.workers import WorkerCachedModel, with_text_results
from rooftree.operators.rows import unique_column_name

UNDETERMINED = "und"

# Block size for parsing, which is vectorised across blocks. Phrases never cross a block boundary, in any language.
BLOCK_LETTERS = 256

# Length of the passages that make up a language's exemplar, drawn from throughout its sampled documents.
PASSAGE_LETTERS = 96

# Matches up to this length occur by chance. A text with even shorter phrases matches no language.
CHANCE_MATCH_LETTERS = 2

_PADDING = 0


def build_suffix_automaton(exemplar: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 spell exactly the substrings of ``exemplar``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in exemplar:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A single language's suffix automaton, stored as a flat transition table.

    Each entry is twice the next state's row offset, plus one if the letter starts a new phrase. Missing transitions
    fall back to the start state's entry. A letter that is absent from the exemplar counts as its own phrase.
    """

    def __init__(self, exemplar: bytes):
        alphabet = bytes([_PADDING, *sorted(set(exemplar))])
        self._columns = bytes(alphabet.find(symbol) + 1 for symbol in range(256))
        transitions = build_suffix_automaton(exemplar.translate(self._columns))
        width = len(alphabet) + 1
        table = np.empty((len(transitions), width), np.int32)
        table[:] = [
            2 * width * transitions[0].get(column, 0) + 1 for column in range(width)
        ]
        for state, targets in enumerate(transitions[1:], 1):
            for column, target in targets.items():
                table[state, column] = 2 * width * target
        table[:, self._columns[_PADDING]] = 0
        self._table = table.ravel()
        # Cost of encoding a phrase as an exemplar offset and a length. This normalises for exemplar size.
        self.bits_per_phrase = log2(len(exemplar) * BLOCK_LETTERS)
        # An exemplar too short to contain every letter bigram yields shorter matches, even for its own language.
        self.chance_letters = np.clip(
            log2(len(exemplar)) / log2(ALPHABET_SIZE), 1, CHANCE_MATCH_LETTERS
        )

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each block, given a matrix with one block per column."""
        row_offsets, phrase_counts = np.zeros((2, blocks.shape[1]), np.int32)
        for letters in translate(blocks, self._columns).reshape(blocks.shape):
            entries = self._table.take(row_offsets + letters)
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return phrase_counts


def _to_padded_blocks(
    letters: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the letters as a matrix with one padded block per column, along with each text's block bounds."""
    block_bounds = sizes_to_bounds(-(-np.diff(bounds) // BLOCK_LETTERS))
    starts = block_bounds[:-1] * BLOCK_LETTERS
    padded = np.full(block_bounds[-1] * BLOCK_LETTERS, _PADDING, np.uint8)
    padded[concat_ranges(starts, starts + np.diff(bounds))[0]] = letters
    return np.ascontiguousarray(padded.reshape(-1, BLOCK_LETTERS).T), block_bounds


@dataclass(frozen=True)
class LanguageModel(WorkerCachedModel):
    """One exemplar per language, normalised by ``fold_letters``. The automata are built once per worker and cached."""

    exemplars: Mapping[str, str]

    @cached_property
    def _parsers(self) -> dict[str, CrossParser]:
        return {
            language: CrossParser(text.encode())
            for language, text in sorted(self.exemplars.items())
        }

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's predicted language, confidence score and bits per letter under that language."""
        if not self.exemplars:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            )
        letters, bounds = fold_letters(texts)
        blocks, block_bounds = _to_padded_blocks(letters, bounds)
        bits_per_phrase = np.array(
            [parser.bits_per_phrase for parser in self._parsers.values()]
        )
        phrases_per_block = np.column_stack(
            [parser.count_phrases(blocks) for parser in self._parsers.values()]
        )
        phrase_counts = sum_by_group(phrases_per_block, block_bounds)
        bits = phrase_counts * bits_per_phrase
        extra_phrases = (bits - bits.min(axis=1, keepdims=True)) / bits_per_phrase.max()
        lengths = np.diff(bounds)
        best_indices = bits.argmin(axis=1)
        chance_letters = np.array(
            [parser.chance_letters for parser in self._parsers.values()]
        )
        chance_penalty = np.maximum(
            phrase_counts[np.arange(len(best_indices)), best_indices]
            - lengths / chance_letters[best_indices],
            0,
        )
        return (
            pa.array([UNDETERMINED, *self._parsers]).take(
                np.where(lengths, best_indices + 1, 0)
            ),
            np.where(
                lengths,
                np.exp(-chance_penalty) / np.exp(-extra_phrases).sum(axis=1),
                0.0,
            ),
            pa.array(bits.min(axis=1) / np.maximum(lengths, 1), mask=lengths == 0),
        )


def train_language_model(
    docs: DataFrame, rows_per_language: int = 1000, exemplar_letters: int = 60_000
) -> LanguageModel:
    """Build each language's exemplar from at most ``rows_per_language`` documents with that ``lang``.

    Distinct passages are sampled by hash from the full text of those documents, up to ``exemplar_letters`` letters.
    Each worker needs about 200 bytes per letter per language. Rows with no id, language or letters are ignored.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_by_label(docs.select("doc_id", "text"), labels, rows_per_language)
    normalised = with_text_results(
        sample, lambda texts: [to_string_array(*fold_letters(texts))], "letters string"
    )
    passage = F.explode(
        F.regexp_extract_all("letters", F.lit(f".{{1,{PASSAGE_LETTERS}}}"), 0)
    )
    cumulative_window = Window.partitionBy("label").orderBy(
        F.xxhash64("passage"), "passage"
    )
    exemplars = (
        normalised.select("label", passage.alias("passage"))
        .distinct()
        .withColumn(
            "before",
            F.sum(F.length("passage")).over(cumulative_window) - F.length("passage"),
        )
        .filter(F.col("before") < exemplar_letters)
        .groupBy("label")
        .agg(F.array_join(F.sort_array(F.collect_list("passage")), ""))
    )
    return LanguageModel(dict(exemplars.collect()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_letter`` to each row, using its full text without truncation.

    The prediction is the language with the lowest normalised phrase count, with ties broken alphabetically. ``score``
    is a softmax confidence from 0 to 1, in which each extra phrase makes a language e times less likely. The same
    penalty applies to each phrase beyond the count expected from chance matches, so random letters and unseen scripts
    score near 0 whichever language is predicted.

    The result is ``und``, score 0 and null bits if the text is null or has no letters, or if the model is empty.
    Duplicate rows are each labelled, existing result columns are overwritten, and empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_letter double"
    return with_text_results(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``, unchanged.

    ``languages`` defaults to all languages in the model. An empty model has no basis for rejecting a text, so by
    default it keeps every text that contains a letter.
    """
    if languages is None and not model.exemplars:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    row_col = unique_column_name(docs, "row")
    predictions = identify_language(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        *(model.exemplars if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select(f"{row_col}.*")
