"""Utilities for processing a batch of texts as flat arrays of bytes, letters or words.

Elements of all texts are concatenated and delimited by *bounds* (offsets): text ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

import string
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words consist of ASCII letters, digits and any non-ASCII characters.
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Each letter is mapped to one byte. These bytes and the word separator are all distinct in their lowest six bits.
ALPHABET_SIZE = 64
WORD_SEPARATOR = ord(" ")
_SPARE_SYMBOLS = np.array(
    [byte for byte in range(64, 128) if chr(byte) not in string.ascii_lowercase + "`"],
    np.uint8,
)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_group(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values of each group along the first axis. Empty groups sum to zero."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return totals


def concat_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the integer ranges ``[start, end)`` and return the values and their bounds."""
    bounds = sizes_to_bounds(ends - starts)
    return (
        np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1]),
        bounds,
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from groups of UTF-8 bytes, without copying the data."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, along with their bounds."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table. Faster than NumPy indexing."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def _append_separator(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, their bounds, and the byte offsets of each word within its text."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into ASCII-lowercased words, treating every non-alphanumeric ASCII character as a delimiter."""
    data, text_bounds = utf8_bytes(pc.ascii_lower(_append_separator(texts)))
    is_word_byte = translate(data, _IS_WORD_BYTE).view(bool)
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    bounds = np.searchsorted(starts, text_bounds)
    text_starts = np.repeat(text_bounds[:-1], np.diff(bounds))
    return TokenizedTexts(
        to_string_array(data[is_word_byte], sizes_to_bounds(ends - starts)),
        bounds,
        starts - text_starts,
        ends - text_starts,
    )


def _hash_strings(words: pa.Array) -> np.ndarray:
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word that is stable across processes."""
    encoded = words.dictionary_encode()
    return _hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with one more value, mixing with the SplitMix64 constants."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + next_values
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(
        code_points < 128,
        code_points,
        _SPARE_SYMBOLS[code_points % len(_SPARE_SYMBOLS)],
    ).astype(np.uint8)
    table[~np.char.isalpha(characters)] = 0
    table[np.char.isspace(characters)] = WORD_SEPARATOR
    return table


def fold_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to one byte per lowercase letter, and return those bytes and their bounds.

    Each word is followed by a single ``WORD_SEPARATOR``. Digits, marks and punctuation are removed, and a-z are kept.
    Other letters are mapped to 37 spare symbols by code point, so collisions within one alphabet are uncommon.
    """
    lowercased = pc.utf8_lower(_append_separator(texts))
    code_points = np.frombuffer(
        utf8_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbols = _build_symbol_table().take(code_points)
    bounds = sizes_to_bounds(
        sum_by_group(
            symbols > 0, sizes_to_bounds(pc.utf8_length(lowercased).to_numpy())
        )
    )
    symbols = symbols[symbols > 0]
    is_letter = symbols != WORD_SEPARATOR
    keep_mask = is_letter | np.roll(is_letter, 1)
    return symbols[keep_mask], sizes_to_bounds(sum_by_group(keep_mask, bounds))


class WordCache:
    """Per-worker cache of the results of an expensive function for recently seen words.

    Each word hashes to a slot that points to a cached word. The cached result is reused only if the words are equal.
    """

    SLOTS = 2**22

    def __init__(self, max_bytes: int = 48 * 1024**2):
        self._max_bytes, self._slots = max_bytes, np.zeros(self.SLOTS, np.int32)
        # Unused slots point to this placeholder word at index 0.
        self._words, self._results = pa.array(["a"]), None

    def apply(
        self, compute_fn: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """Return the result for each word, computing only cache misses.

        ``compute_fn`` must be the same on every call. It is not stored, to avoid a model-cache reference cycle.
        """
        if self._results is None:
            self._results = compute_fn(self._words)
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary
        slots = _hash_strings(unique_words) % self.SLOTS
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), unique_words).to_numpy(
            zero_copy_only=False
        )
        uncached_words = unique_words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(uncached_words))
        self._results = pa.concat_arrays([self._results, compute_fn(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        results = self._results.take(cache_indices)
        if (
            len(unique_words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._words, self._results, cache_indices = (
                unique_words,
                results,
                np.arange(len(unique_words)),
            )
            self._slots[:] = 0
        self._slots[slots] = cache_indices
        return results.take(encoded.indices)
