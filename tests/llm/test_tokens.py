"""Tests for token IDs, token counts and the token store against the tokenizer library run on unsplit texts."""

import json
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftree.llm.jobs import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from rooftree.llm.texts import WordCache
from rooftree.llm.token_counts import ChunkedTokenCounter, count_tokens
from rooftree.llm.token_store import TokenStore, write_token_store
from rooftree.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Fragments that make text hard to split: whitespace runs, contractions, special tokens, combining marks and multibyte characters.
TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x85",
        "\x00",
    ),
    *(
        "the",
        " House",
        " ab",
        "a" * 40,
        "'",
        "'s",
        "'ll",
        "l",
        "12",
        "3",
        ".",
        ",",
        "!?",
        ";",
        "...",
        "-",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>", "<|ENDOFTEXT|>"),
    *(
        "é",
        "e",
        "\u0301",
        "İ",
        " İİ",
        "Σ",
        "ß",
        "\u02b9",
        "\u037e",
        "ª",
        "×",
        "日本",
        "🏡",
        "\u1100",
        "\u1161",
    ),
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=120).map("".join)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER]
)


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path(name))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_to_id_lists(text_encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@given(st.lists(edge_case_texts, max_size=6))
def test_cached_word_encoding_matches_reference_ids(name, texts):
    assert encoder(name).keeps_words_apart
    assert encode_to_id_lists(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@parametrize_tokenizers
def test_chunked_token_count_matches_reference_count(name):
    rng, total_splices = Random(1), 0
    for _ in range(300):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 150)))
        num_tokens, num_splices = ChunkedTokenCounter(
            encoder(name), rng.randint(50, 90), rng.randint(1, 49)
        ).count_one(text)
        assert num_tokens == len(reference_token_ids(name, text)), text
        assert encode_to_id_lists(encoder(name), [text]) == [
            reference_token_ids(name, text)
        ], text
        total_splices += num_splices
    assert total_splices > 300


def test_overlap_expands_for_word_longer_than_chunk():
    text = f"{'some words ' * 30}{'ab' * 100_000}{' ' * 900}{'more words ' * 30_000}"
    num_tokens, num_splices = ChunkedTokenCounter(
        encoder(COUNTING_TOKENIZER), 200, 50
    ).count_one(text)
    assert (
        num_tokens == len(reference_token_ids(COUNTING_TOKENIZER, text))
        and num_splices > 2
    )


def test_text_is_not_split_when_tokenizer_crosses_word_boundaries(tmp_path):
    config = json.loads(encoder(COUNTING_TOKENIZER).definition)
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    (tmp_path / "other.json").write_text(json.dumps(config))
    custom_encoder = TextEncoder(tmp_path / "other.json")
    text = "one,\ntwo three " * 20
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert not custom_encoder.keeps_words_apart and encode_to_id_lists(
        custom_encoder, [text, ""]
    ) == [expected, []]
    assert np.array_equal(
        ChunkedTokenCounter(custom_encoder, 100, 50).count(pa.array([text])),
        [[len(expected)], [0]],
    )


def test_word_cache_overflow_and_collisions_do_not_change_results(monkeypatch):
    monkeypatch.setattr(WordCache, "SLOTS", 16)
    rng = Random(1)
    word_cache = WordCache(max_bytes=400)
    for _ in range(50):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(30))]
        assert word_cache.apply(
            pc.utf8_upper, pa.array(words, pa.string())
        ).to_pylist() == [word.upper() for word in words]


def test_counts_tokens_for_edge_case_rows_and_empty_input(spark):
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        encoder(COUNTING_TOKENIZER),
    )
    expected = [
        (doc_id, len(reference_token_ids(COUNTING_TOKENIZER, text)), doc_id == 2**62)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens", F.col("n_splices") > 0), expected
    )
    assert (
        count_tokens(
            create_documents_df(spark, []), encoder(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    phrases = [
        generate_text(Random(seed), [f"word{n}" for n in range(500)], 4)
        for seed in range(60)
    ]
    return [
        *(
            (doc_id, generate_text(rng, phrases, 6))
            for doc_id in rng.sample(range(10, 9999), 900)
        ),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows) -> Path:
    path = tmp_path_factory.mktemp("with space") / "store"
    write_token_store(
        with_conflicting_columns(create_documents_df(spark, rows)),
        encoder(TRAINING_TOKENIZER),
        str(path),
        end_id=2,
    )
    return path


def test_store_round_trips_token_ids_in_doc_id_order(spark, folder, rows):
    stored_rows = sorted(
        TokenStore(folder.as_uri()).read(spark).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*reference_token_ids(TRAINING_TOKENIZER, text), 2])
        for doc_id, text in rows
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]

    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((folder / "dictionary").read_bytes())
    )
    compressed = b"".join(
        shard.read_bytes() for shard in sorted(folder.glob("shards/*.zst"))
    )
    decompressed = decompressor.stream_reader(
        compressed, read_across_frames=True
    ).read()
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in stored_rows for token in row.ids
    ]


def test_documents_are_readable_by_offset_and_dictionary_improves_compression(
    spark, folder, rows
):
    store = TokenStore(folder.as_uri())
    texts_by_id = {doc_id: text for doc_id, text in rows[:40:3]}
    expected = {
        doc_id: [*reference_token_ids(TRAINING_TOKENIZER, text), 2]
        for doc_id, text in texts_by_id.items()
    }
    assert_rows_equal(
        store.read(spark, F.col("doc_id").isin(*texts_by_id)).drop("start"),
        expected.items(),
    )
    for entry in (
        store.index(spark).filter(F.col("doc_id").isin(*texts_by_id)).collect()
    ):
        (ids,) = store.read_frames(entry.shard, entry.offset, [entry.length])
        assert ids.tolist() == expected[entry.doc_id] and entry.length < 0.7 * len(
            zstandard.compress(ids.tobytes())
        )


def test_reading_order_follows_table_row_order(
    spark, folder, rows, tmp_path, with_settings
):
    sampled_rows = Random(2).sample(
        [*rows[::3], *EDGE_CASE_ROWS, *rows[:5]],
        len(rows[::3]) + len(EDGE_CASE_ROWS) + 5,
    )
    indexed_rows = [
        (*row, position)
        for position, row in enumerate(
            [*sampled_rows, (4, "a text that was never stored")]
        )
    ]
    mix_df = with_conflicting_columns(
        create_documents_df(spark, indexed_rows, "position long")
    ).withColumn("_metadata", F.lit(0))
    mix_df.repartitionByRange(5, "position").sortWithinPartitions(
        "position"
    ).write.parquet(str(tmp_path / "mix"))
    with_settings({"spark.sql.files.maxPartitionBytes": "4096"})

    store = TokenStore(folder.as_uri())
    *entries, unmatched_entry = store.reading_order(
        spark.read.parquet(str(tmp_path / "mix"))
    ).collect()
    assert [entry[:2] for entry in entries] == [
        (position, doc_id) for doc_id, _, position in indexed_rows[:-1]
    ]
    assert (unmatched_entry.position, unmatched_entry.shard) == (
        len(sampled_rows),
        None,
    )
    for entry, (_, text) in zip(entries, sampled_rows):
        (ids,) = store.read_frames(entry.shard, entry.offset, [entry.length])
        assert ids.tolist() == [*reference_token_ids(TRAINING_TOKENIZER, text), 2]


def test_store_allows_empty_input_but_rejects_existing_path_and_mismatched_dictionary(
    spark, tmp_path
):
    path = tmp_path / "store"
    empty_df = create_documents_df(spark, [])
    assert (
        write_token_store(empty_df, encoder(TRAINING_TOKENIZER), str(path))
        .checksums(spark)
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(empty_df, encoder(TRAINING_TOKENIZER), str(path))
    (path / "dictionary").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="does not match"):
        TokenStore(path.as_uri())
