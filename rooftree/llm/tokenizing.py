"""A tokenizer of the ``tokenizers`` library, prepared for use in tasks."""

import json
import os
import sys
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from rooftree.llm.texts import (
    WordCache,
    sizes_to_bounds,
    to_list_array,
    to_string_array,
    sum_by_group,
    translate,
    utf8_bytes,
)
from rooftree.llm.workers import WorkerCachedModel, iter_text_slices

# Split patterns of published tokenizers that neither look back nor join white space to the text before it.
WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)

# How far those patterns read to choose an alternative, as in "'ll" and the character after it.
PATTERN_LOOKAHEAD_CHARS = 4

# In those patterns a word also ends between a letter and any of these marks.
_PUNCTUATION = ".,;:!?"

# What the bytes before a place prove about the character that ends there. Each value implies the lower ones.
_NOTHING, _NO_WHITE_SPACE, _LETTER = range(3)

_BYTES_PER_CALL = 2048


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The file of that name in the folder, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _flatten_steps(stage: dict | None, members: str) -> list[dict]:
    if stage is None:
        return []
    return (
        [step for member in stage[members] for step in _flatten_steps(member, members)]
        if members in stage
        else [stage]
    )


def _is_word_splitter(step: dict) -> bool:
    if step["type"] == "Split":
        return step["pattern"].get("Regex") in WORD_PATTERNS and step["behavior"] in (
            "Removed",
            "Isolated",
        )
    return step["type"] == "ByteLevel" and step["use_regex"]


def _preserves_word_boundaries(config: dict) -> bool:
    """Whether the configuration shows that white space after a word always starts afresh."""
    squeeze_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    normalizers = _flatten_steps(config["normalizer"], "normalizers")
    splitters = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == squeeze_spaces
            for step in normalizers
        )
        and any(map(_is_word_splitter, splitters[:1]))
        and all(step["type"] == "ByteLevel" for step in splitters[1:])
        and not any(step.get("add_prefix_space") for step in splitters)
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


@cache
def _build_char_ending_table() -> np.ndarray:
    """For every two bytes, what is certain of a UTF-8 character that ends in them."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.full((256, 256), _NO_WHITE_SPACE, np.uint8)
    # Two bytes identify the Latin, Greek and Cyrillic letters, which normalising leaves letters, but for the dotted I.
    letters = [letter for letter in characters[:0x530] if letter.lower().isalpha()]
    for members, certainty in (
        (letters, _LETTER),
        (characters[np.char.isspace(characters)], _NOTHING),
    ):
        for *before, last in map(str.encode, members):
            table[before[-1] if before else slice(None), last] = certainty
    return table


def _split_at_word_boundaries(
    texts: pa.Array, punctuation: bytes
) -> tuple[pa.Array, np.ndarray]:
    """The texts in pieces, cut before each space, line feed or mark that follows a word; and the pieces' bounds."""
    data, bounds = utf8_bytes(texts)
    needs = bytes(
        _NO_WHITE_SPACE if byte in b" \n" else _LETTER if byte in punctuation else 0
        for byte in range(256)
    )
    needed = translate(data, needs)
    places = np.flatnonzero(needed > 0)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[places] = (
        _build_char_ending_table()[data.take(places - 2, mode="clip"), data[places - 1]]
        >= needed[places]
    )
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    return to_string_array(data, cuts), np.searchsorted(cuts, bounds)


class TextEncoder(WorkerCachedModel):
    """Gives the library's ids for whole texts, without added special tokens, truncation or padding.

    The file is read where the job is submitted and travels with the encoder, so executors need no copy.

    The library spends most of its time on words that it has encoded before. If the configuration proves that a word's
    ids do not depend on its neighbours, ``keeps_words_apart`` is true and a worker asks only about words new to it.
    Any other tokenizer is given whole texts.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self.definition)
        config = json.loads(tokenizer.to_str())
        self.highest_id = max(tokenizer.get_vocab().values())
        self.keeps_words_apart = _preserves_word_boundaries(config)
        self.normalises = config["normalizer"] is not None
        added = [token["content"] for token in config["added_tokens"]]
        self._punctuation = "".join(
            mark for mark in _PUNCTUATION if mark not in "".join(added)
        ).encode()
        # Cutting a text can change where words end only within this many characters of the cut.
        self.reach = PATTERN_LOOKAHEAD_CHARS + max(map(len, added), default=0)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _remembered(self) -> WordCache:
        return WordCache()

    def _encode_each(self, pieces: pa.Array, are_words: bool = False) -> pa.ListArray:
        """The ids of each piece. Single words go to the library as one text, which it handles faster than a list."""
        ids = [np.zeros(0, np.int32)]
        sizes = [np.zeros(0, np.int64)]
        for part in iter_text_slices(pieces, _BYTES_PER_CALL):
            texts = pieces[part].to_numpy(zero_copy_only=False).tolist()
            encoding = self.encode_with_offsets("".join(texts)) if are_words else None
            if (
                encoding is None
                or encoding.token_to_word(len(encoding) - 1) != len(texts) - 1
            ):
                encoding = self._tokenizer.encode(
                    texts, is_pretokenized=True, add_special_tokens=False
                )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
            )
        return to_list_array(
            np.concatenate(ids), sizes_to_bounds(np.concatenate(sizes))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_word = pc.and_(
            pc.starts_with(pieces, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(pieces, 1)),
        )
        words, others = (
            np.flatnonzero(is_word.to_numpy(zero_copy_only=False) == side)
            for side in (True, False)
        )
        encoded = [
            self._encode_each(pieces.take(words), are_words=True),
            self._encode_each(pieces.take(others)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([words, others]), kind="stable")
        )

    def encode_with_offsets(self, text: str) -> Encoding:
        """The library's own encoding of one text."""
        return self._tokenizer.encode(text, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and their bounds."""
        if self.keeps_words_apart:
            pieces, bounds = _split_at_word_boundaries(texts, self._punctuation)
            encoded = self._remembered.apply(self._encode_pieces, pieces)
        else:
            encoded = self._encode_each(texts)
            bounds = np.arange(len(texts) + 1)
        return encoded.flatten().to_numpy(), sizes_to_bounds(
            sum_by_group(encoded.value_lengths().to_numpy(), bounds)
        )
