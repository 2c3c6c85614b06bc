"""Compute exact token counts for documents of any length by encoding and splicing overlapping chunks.

The tokenizer needs over 100 bytes of memory per character, so long texts are encoded in chunks. A chunk edge may split
a word or a special token, so tokens near the edges can be wrong. Adjacent chunks are therefore spliced at a
*stable boundary*: a position where both start a new word, far enough from both edges to be unaffected by them.

The result is exact. The left chunk is correct as of its last splice and extends past the boundary, so the full text has
a boundary there too. Tokens never span words and word splitting has no lookbehind, so from that point the right chunk
tokenizes the same way as the full text. If the overlap contains no stable boundary, it is doubled until it does.
"""

from bisect import bisect_left
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftree.llm.tokenizing import TextEncoder
from rooftree.llm.workers import with_text_results

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


class _Chunk:
    """The character offsets and word index of each token in ``text[start:end]``."""

    def __init__(self, encoder: TextEncoder, text: str, start: int, end: int):
        encoding = encoder.encode_with_offsets(text[start:end])
        self.start, self.end = start, min(end, len(text))
        self.offsets = encoding.offsets
        self.words = [*encoding.word_ids, None]

    def word_ends(self, start: int, end: int) -> dict[int, int]:
        """Map each word-end position in ``[start, end)`` of the text to the number of chunk tokens before it."""
        token_indices = range(
            *(
                bisect_left(self.offsets, position - self.start, key=itemgetter(1))
                for position in (start, end)
            )
        )
        return {
            self.start + self.offsets[i][1]: i + 1
            for i in token_indices
            if self.words[i] != self.words[i + 1]
        }


@dataclass(frozen=True)
class ChunkedTokenCounter:
    """Counts tokens in chunks of ``chunk_chars`` characters that overlap by at least ``overlap_chars``."""

    encoder: TextEncoder
    chunk_chars: int = CHUNK_CHARS
    overlap_chars: int = OVERLAP_CHARS

    def __post_init__(self):
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")

    def _splice(self, text: str, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return each chunk's token count before the first stable boundary, or None if there is no such boundary."""
        safe_range = (right.start + self.encoder.reach, left.end - self.encoder.reach)
        right_word_ends = right.word_ends(*safe_range)
        for position, left_tokens in left.word_ends(*safe_range).items():
            # A normaliser may merge characters over any distance, but not across whitespace.
            if position in right_word_ends and (
                text[position] in " \n" or not self.encoder.normalises
            ):
                return left_tokens, right_word_ends[position]
        return None

    def count_one(self, text: str) -> tuple[int, int]:
        """Return the number of tokens in the text and the number of splices needed."""
        left = _Chunk(self.encoder, text, 0, self.chunk_chars)
        overlap = self.overlap_chars
        n_tokens = n_splices = 0
        while left.end < len(text):
            right = _Chunk(
                self.encoder, text, left.end - overlap, left.end + self.chunk_chars
            )
            if splice := self._splice(text, left, right):
                left_tokens, right_tokens = splice
                n_tokens = n_tokens + left_tokens - right_tokens
                n_splices = n_splices + 1
                left, overlap = right, self.overlap_chars
            else:
                left = _Chunk(self.encoder, text, left.start, left.end + overlap)
                overlap = 2 * overlap
        return n_tokens + len(left.offsets), n_splices

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token and splice counts per text. Single-chunk texts need no offsets and are encoded as one batch."""
        needs_chunking = (
            pc.utf8_length(texts).to_numpy() > self.chunk_chars
        ) & self.encoder.keeps_words_apart
        token_counts, splice_counts = np.zeros((2, len(texts)), np.int64)
        token_counts[~needs_chunking] = np.diff(
            self.encoder.encode(texts.filter(~needs_chunking))[1]
        )
        for row in np.flatnonzero(needs_chunking):
            token_counts[row], splice_counts[row] = self.count_one(texts[row].as_py())
        return token_counts, splice_counts


def count_tokens(
    docs: DataFrame,
    encoder: TextEncoder,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens`` and ``n_splices`` columns without a shuffle. Token counts match tokenizing the full text.

    Null and empty texts have zero tokens. Duplicate rows are each counted, existing columns with those names are
    replaced, and empty input gives empty output. Texts are not chunked if the tokenizer's boundaries may be unstable.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        ChunkedTokenCounter(encoder, chunk_chars, overlap_chars)
    )
    return with_text_results(
        docs,
        lambda texts: broadcast_counter.value.count(texts),
        "n_tokens long, n_splices long",
    )
