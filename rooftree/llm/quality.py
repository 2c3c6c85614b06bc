"""Document quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a latent vector, and pairwise interactions are dot products of those vectors. The sum
over all pairs equals half of (square of the sum - sum of the squares), so it can be computed in linear time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.sampling import filter_binary_labels, sample_by_label
from rooftree.llm.texts import (
    sizes_to_bounds,
    extend_hashes,
    hash_words,
    to_list_array,
    owners,
    concat_ranges,
    split_words,
    sum_by_group,
    translate,
    utf8_bytes,
)
from rooftree.llm.workers import with_text_results

NUM_HASHED_FEATURES = 2**16
FACTOR_RANK = 8

# Mini-batch Adagrad settings. Only the hashed features are regularised, as there are enough of them to overfit.
TRAINING_STEPS = 800
BATCH_ROWS = 32
LEARNING_RATE = 0.1
REGULARISATION_STRENGTH = 2e-3


def _build_byte_mask(predicate: Callable[[str], bool]) -> bytes:
    return bytes(byte < 128 and predicate(chr(byte)) for byte in range(256))


# Each character class yields one text statistic: the fraction of the text's bytes in that class.
_BYTE_CLASS_MASKS = (
    _build_byte_mask(str.isupper),
    _build_byte_mask(str.isdigit),
    _build_byte_mask(" ".__contains__),
    _build_byte_mask("\n".__contains__),
    _build_byte_mask(".,;:".__contains__),
    _build_byte_mask("!?".__contains__),
    _build_byte_mask(lambda char: not (char.isalnum() or char in " \n.,;:!?")),
)
NUM_TEXT_STATISTICS = len(_BYTE_CLASS_MASKS) + 6


def _repetition_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    codes = (
        pa.array(extend_hashes(hashes, owners(bounds).astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return sum_by_group(is_duplicate, bounds) / np.maximum(np.diff(bounds), 1)


def _compute_text_statistics(
    texts: pa.Array,
    word_hashes: np.ndarray,
    word_lengths: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Compute size, mean word length, character class and repetition statistics for each text."""
    data, byte_bounds = utf8_bytes(texts)
    n_bytes = np.maximum(np.diff(byte_bounds), 1)
    n_words = np.maximum(np.diff(bounds), 1)
    prev_hashes = np.where(
        np.diff(owners(bounds), prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )
    lines = pc.split_pattern(texts, "\n")
    ratios = [
        *(
            sum_by_group(translate(data, mask), byte_bounds) / n_bytes
            for mask in _BYTE_CLASS_MASKS
        ),
        sum_by_group(word_hashes == prev_hashes, bounds) / n_words,
        _repetition_ratio(word_hashes, bounds),
        _repetition_ratio(extend_hashes(prev_hashes, word_hashes), bounds),
        _repetition_ratio(
            hash_words(lines.flatten()),
            sizes_to_bounds(lines.value_lengths().to_numpy()),
        ),
    ]
    return np.column_stack(
        [
            np.log(n_bytes),
            np.log1p(sum_by_group(word_lengths, bounds) / n_words),
            *np.sqrt(ratios),
        ]
    )


@dataclass(frozen=True)
class Features:
    """Sparse (CSR) feature matrix. The first ``NUM_TEXT_STATISTICS`` ids are text statistics, present in every row."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def extract(cls, texts: pa.Array, tags: pa.Array) -> "Features":
        """Extract features. A word's value is the square root of its relative frequency; a metadata tag's is 1."""
        words = split_words(texts)
        rows = np.arange(len(texts))
        hashes = hash_words(words.values)
        tag_rows = owners(sizes_to_bounds(tags.value_lengths().to_numpy()))
        flat_indices = owners(words.bounds) * NUM_HASHED_FEATURES + (
            hashes % NUM_HASHED_FEATURES
        ).astype(np.int64)
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        word_rows, word_ids = np.divmod(flat_indices, NUM_HASHED_FEATURES)
        tag_ids = (hash_words(tags.flatten()) % NUM_HASHED_FEATURES).astype(np.int64)
        statistics = _compute_text_statistics(
            texts, hashes, words.ends - words.starts, words.bounds
        )
        coo_parts = [
            (
                np.repeat(rows, NUM_TEXT_STATISTICS),
                np.tile(np.arange(NUM_TEXT_STATISTICS), len(rows)),
                statistics.ravel(),
            ),
            (
                word_rows,
                NUM_TEXT_STATISTICS + word_ids,
                np.sqrt(counts / np.diff(words.bounds)[word_rows]),
            ),
            (tag_rows, NUM_TEXT_STATISTICS + tag_ids, np.ones(len(tag_ids))),
        ]
        row_indices, ids, values = map(np.concatenate, zip(*coo_parts))
        order = np.argsort(row_indices, kind="stable")
        return cls(
            ids[order].astype(np.int32),
            values[order].astype(np.float32),
            sizes_to_bounds(np.bincount(row_indices)),
        )

    def take(self, row_indices: np.ndarray) -> "Features":
        entry_indices, bounds = concat_ranges(
            self.bounds[row_indices], self.bounds[row_indices + 1]
        )
        return Features(self.ids[entry_indices], self.values[entry_indices], bounds)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class FactorisationMachine:
    """Binary classifier holding its parameters and metadata column names. Before ``fit``, every score is 0.5."""

    def __init__(self, metadata: Sequence[str] = ()):
        num_features = NUM_TEXT_STATISTICS + NUM_HASHED_FEATURES
        self.metadata, self.bias = tuple(metadata), 0.0
        self.centres = np.zeros(num_features, np.float32)
        self.scales = np.ones(num_features, np.float32)
        # One row per feature: the linear weight followed by the latent vector.
        self.parameters = np.zeros((num_features, 1 + FACTOR_RANK), np.float32)

    def _forward(
        self, features: Features
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, the scaled values, their products with the parameters, and those products' row sums."""
        values = (features.values - self.centres[features.ids]) / self.scales[
            features.ids
        ]
        products = self.parameters.take(features.ids, axis=0) * values[:, None]
        row_sums = sum_by_group(products, features.bounds, np.float64)
        sum_squares = sum_by_group(
            np.einsum("ij,ij->i", products[:, 1:], products[:, 1:]),
            features.bounds,
            np.float64,
        )
        return (
            self.bias
            + row_sums[:, 0]
            + ((row_sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2,
            values,
            products,
            row_sums,
        )

    def score(self, features: Features) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._forward(features)[0])

    def fit(self, features: Features, labels: np.ndarray, weights: np.ndarray) -> None:
        """Minimise the weighted logistic loss. Deterministic for the same rows in the same order."""
        rng = np.random.default_rng(0)
        weights = weights / weights.mean()
        statistics = features.values[features.ids < NUM_TEXT_STATISTICS].reshape(
            -1, NUM_TEXT_STATISTICS
        )
        self.centres[:NUM_TEXT_STATISTICS], self.scales[:NUM_TEXT_STATISTICS] = (
            statistics.mean(axis=0),
            statistics.std(axis=0) + 0.05,
        )
        self.bias = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
        seen_ids = np.unique(features.ids)
        self.parameters[seen_ids, 1:] = rng.normal(
            0, 0.01, (len(seen_ids), FACTOR_RANK)
        )
        squared_gradients = np.full_like(self.parameters, 0.01)
        for batch_indices in rng.integers(
            len(labels), size=(TRAINING_STEPS, min(BATCH_ROWS, len(labels)))
        ):
            batch = features.take(batch_indices)
            margins, values, products, row_sums = self._forward(batch)
            errors = (
                (sigmoid(margins) - labels[batch_indices])
                * weights[batch_indices]
                / len(batch_indices)
            )
            row_indices = owners(batch.bounds)
            entry_gradients = row_sums[row_indices] - products
            entry_gradients[:, 0] = 1
            entry_gradients *= (errors[row_indices] * values)[:, None]
            ids, inverse_indices = np.unique(batch.ids, return_inverse=True)
            gradients = np.column_stack(
                [np.bincount(inverse_indices, column) for column in entry_gradients.T]
            )
            gradients[NUM_TEXT_STATISTICS:] += (
                REGULARISATION_STRENGTH * self.parameters[ids[NUM_TEXT_STATISTICS:]]
            )
            squared_gradients[ids] += gradients**2
            self.parameters[ids] -= (
                LEARNING_RATE * gradients / np.sqrt(squared_gradients[ids])
            )
            self.bias -= LEARNING_RATE * errors.sum()


def _metadata_tags(metadata: Sequence[str]) -> Column:
    tags = (
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in metadata
    )
    return F.array(*tags).cast("array<string>")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rows_per_label: int = 4000,
) -> FactorisationMachine:
    """Train on at most ``rows_per_label`` documents per ``label`` (0 and 1), reweighted to the true class proportions.

    ``labels`` has columns ``doc_id`` and ``label``; other label values and nulls are ignored. ``metadata`` lists the
    columns of ``docs`` to use as categorical features, with null as its own category. Features are extracted on the
    executors and only they are collected to the driver. Their number per document is bounded regardless of its length.
    """

    def extract_features(texts: pa.Array, tags: pa.Array) -> list[pa.Array]:
        features = Features.extract(texts, tags)
        return [
            to_list_array(features.ids, features.bounds),
            to_list_array(features.values, features.bounds),
        ]

    tagged_df = docs.select("doc_id", "text", _metadata_tags(metadata).alias("tags"))
    sample_df = sample_by_label(tagged_df, filter_binary_labels(labels), rows_per_label)
    features_df = with_text_results(
        sample_df,
        extract_features,
        "ids array<int>, values array<float>",
        F.col("tags"),
    )
    sort_key = F.xxhash64("text", "tags", "label").alias("order")
    table = (
        features_df.select(sort_key, "label", "weight", "ids", "values")
        .toArrow()
        .sort_by("order")
    )
    model = FactorisationMachine(metadata)
    if len(table):
        ids, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("ids", "values")
        )
        features = Features(
            ids, values, sizes_to_bounds(pc.list_value_length(table["ids"]).to_numpy())
        )
        model.fit(features, table["label"].to_numpy(), table["weight"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the full text without truncation.

    Null texts are treated as empty and still scored on their statistics and metadata. Duplicate rows are each scored,
    an existing ``score`` column is replaced, and empty input gives empty output. An untrained model always scores 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, tags: pa.Array) -> list[np.ndarray]:
        return [broadcast_model.value.score(Features.extract(texts, tags))]

    return with_text_results(
        docs, score_batch, "score double", _metadata_tags(model.metadata)
    )
