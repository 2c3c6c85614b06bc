"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for short terms normalised by ``fold_letters``.

A term's features are its three-symbol subsequences, including a boundary marker at each end. Each occurrence has weight
``DECAY`` to the power of the number of skipped symbols, so inserting or deleting a letter yields a similar term.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from rooftree.llm.texts import WORD_SEPARATOR, ALPHABET_SIZE, utf8_bytes

DECAY = 0.5
NUM_SUBSEQUENCES = ALPHABET_SIZE**3

_CELLS_PER_BATCH = 2**19


@cache
def _weighted_position_triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all position triples in a string of the given length, along with their weights."""
    triples = np.array(list(combinations(range(length), 3))).T
    return triples, (DECAY ** (triples[2] - triples[0] - 2)).astype(np.float32)


def _group_by_length(
    terms: pa.Array, width: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, symbols) batches of equal-length terms, with one term per column, padded by boundary markers."""
    data, bounds = utf8_bytes(terms)
    lengths = np.diff(bounds)
    for length in np.unique(lengths):
        term_indices = np.flatnonzero(lengths == length)
        batch_size = max(
            1,
            _CELLS_PER_BATCH
            // (width * len(_weighted_position_triples(length + 2)[1])),
        )
        for batch_indices in np.split(
            term_indices, np.arange(batch_size, len(term_indices), batch_size)
        ):
            letters = data[np.arange(length)[:, None] + bounds[batch_indices]]
            yield batch_indices, (
                np.pad(letters, ((1, 1), (0, 0)), constant_values=WORD_SEPARATOR)
                % ALPHABET_SIZE
            ).astype(np.int32)


def _encode_subsequences(symbols: np.ndarray) -> np.ndarray:
    first, second, third = _weighted_position_triples(len(symbols))[0]
    return (
        (symbols * ALPHABET_SIZE**2)[first]
        + (symbols * ALPHABET_SIZE)[second]
        + symbols[third]
    )


def _kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Compute the norm ``sqrt(k(x, x))`` of each term by dynamic programming."""
    is_equal = symbols[:, None] == symbols[None, :]
    matches = is_equal.astype(np.float32)
    for depth in (1, 2):
        for position in range(1, len(matches) - 1):
            matches[position] += DECAY * matches[position - 1]
        for position in range(1, len(matches) - 1):
            matches[:, position] += DECAY * matches[:, position - 1]
        matches = matches[:-1, :-1] * is_equal[depth:, depth:]
    return np.sqrt(matches.sum(axis=(0, 1), dtype=np.float64))


def project_terms(terms: pa.Array, direction: np.ndarray) -> np.ndarray:
    """Return the dot product of each term's unit feature vector with ``direction`` (one entry per subsequence)."""
    projections = np.zeros(len(terms))
    for indices, symbols in _group_by_length(terms):
        contributions = (
            direction.take(_encode_subsequences(symbols))
            * _weighted_position_triples(len(symbols))[1][:, None]
        )
        projections[indices] = contributions.sum(
            axis=0, dtype=np.float64
        ) / _kernel_norms(symbols)
    return projections


class NystroemApproximation:
    """Nystroem approximation (Williams and Seeger, 2001) of the normalised kernel, using a few landmark terms."""

    def __init__(self, landmarks: pa.Array):
        batches = [
            (indices, symbols, _encode_subsequences(symbols))
            for indices, symbols in _group_by_length(landmarks)
        ]
        unique_codes = np.unique(
            np.concatenate([codes.ravel() for _, _, codes in batches])
        )
        # Row 0 of the feature matrix is reserved for subsequences that do not occur in any landmark.
        self._rows = np.zeros(NUM_SUBSEQUENCES, np.int32)
        self._rows[unique_codes] = 1 + np.arange(len(unique_codes))
        self._features = np.zeros((1 + len(unique_codes), len(landmarks)), np.float32)
        for indices, symbols, codes in batches:
            weights = _weighted_position_triples(len(symbols))[1][
                :, None
            ] / _kernel_norms(symbols)
            np.add.at(self._features, (self._rows[codes], indices), weights)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(landmarks))
        is_significant = eigenvalues > 1e-4
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def kernel(self, terms: pa.Array) -> np.ndarray:
        """Compute the normalised kernel between each term and each landmark."""
        kernel_matrix = np.zeros((len(terms), self._features.shape[1]))
        for indices, symbols in _group_by_length(
            terms, width=kernel_matrix.shape[1] // 8 + 1
        ):
            landmark_features = self._features[
                self._rows[_encode_subsequences(symbols)]
            ]
            kernel_matrix[indices] = (
                np.tensordot(
                    _weighted_position_triples(len(symbols))[1], landmark_features, 1
                )
                / _kernel_norms(symbols)[:, None]
            )
        return kernel_matrix

    def embed(self, terms: pa.Array) -> np.ndarray:
        """Return embeddings whose dot products approximate the kernel, and are exact if either term is a landmark."""
        return self.kernel(terms) @ self._whitening

    def unfold(self, weights: np.ndarray) -> np.ndarray:
        """Map embedding weights to a direction in subsequence space.

        With it, ``project_terms`` computes ``embed(terms) @ weights`` at a cost independent of the number of landmarks.
        """
        return (self._features @ (self._whitening @ weights).astype(np.float32))[
            self._rows
        ]
