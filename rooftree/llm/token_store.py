"""Compressed storage for token ids, with random access by document.

A store is a directory containing:

- ``shards/*.zst``: one Zstandard frame per document, sorted by ``doc_id``. Each frame holds the document's token ids as
  little-endian unsigned integers. ``zstd -d -D dictionary`` decompresses a shard into a flat array of ids.
- ``dictionary``: the Zstandard dictionary shared by all frames, so even short documents compress well independently.
- ``index``: a Parquet table with one row per document: its shard, byte offset, byte length and text hash.
- ``shard_list``: a Parquet table with one row per shard: the total number of tokens in all preceding shards.
- ``manifest.json``: the token id dtype and the hashes of the dictionary and tokenizer. It is written last.

Tasks access shards through ``pyarrow.fs``. Each task attempt writes a uniquely named file, and only files listed in the
index, which Spark commits, belong to the store. A failed or retried task therefore leaves at most an orphaned file.
"""

import hashlib
import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.llm.sampling import sample_by_label
from rooftree.llm.texts import sizes_to_bounds, to_list_array
from rooftree.llm.tokenizing import TextEncoder
from rooftree.llm.workers import (
    parse_arrow_schema,
    ship_package,
    iter_text_slices,
    sanitised_text,
    with_text_results,
)
from rooftree.operators.joins import broadcast_if_small, find_hot_keys, skew_join
from rooftree.operators.rows import keep_first
from rooftree.session import get_write_partitions
from rooftree.sources.folders import Folder
from rooftree.sources.scratch import materialize_as_parquet

INDEX_SCHEMA = "doc_id long, text_hash long, shard string, offset long, length long, first_token long, n_tokens long"
SHARD_LIST_SCHEMA = "shard string, tokens_before long"

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 64 * 1024

# Maximum number and size of dictionary training samples. Longer documents are split into several samples.
DICTIONARY_SAMPLE_ROWS = 2000
DICTIONARY_SAMPLE_BYTES = 8192

# Adjacent frames are coalesced into a single read of up to roughly this many tokens.
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store."""

    id_type: str
    end_id: int | None
    dictionary_sha256: str
    tokenizer_sha256: str


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _serialise_tokens(
    encoder: TextEncoder, texts: pa.Array, id_type: str, end_id: int | None
) -> list[bytes]:
    ids, bounds = encoder.encode(texts)
    ids, end_bytes = (
        ids.astype(id_type),
        np.array([] if end_id is None else [end_id], id_type).tobytes(),
    )
    return [
        ids[start:end].tobytes() + end_bytes for start, end in pairwise(bounds.tolist())
    ]


def train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there is too little sample data."""
    if len(samples) < 10 or sum(map(len, samples)) < DICTIONARY_BYTES:
        # Leading zeros prevent token ids from being misread as the header of a trained dictionary.
        return bytes(8) + b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _write_shard(
    batches: Iterator[tuple[pa.RecordBatch, list[bytes]]],
    uri: str,
    dictionary: bytes,
    bytes_per_id: int,
) -> Iterator[list]:
    """Compress batches of serialised documents into a new shard file and yield the index columns for each batch."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, compression_dict, write_checksum=True
    )
    file_system, root = _resolve_filesystem(uri)
    shard = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.zst"
    tokens_written = 0
    with file_system.open_output_stream(
        f"{root}/shards/{shard}", compression=None
    ) as stream:
        for batch, payloads in chain([first_batch], batches):
            frames = [compressor.compress(payload) for payload in payloads]
            offsets = stream.tell() + sizes_to_bounds([len(frame) for frame in frames])
            token_bounds = tokens_written + sizes_to_bounds(
                [len(payload) // bytes_per_id for payload in payloads]
            )
            stream.write(b"".join(frames))
            tokens_written = token_bounds[-1]
            locations = [
                [shard] * len(frames),
                offsets[:-1],
                np.diff(offsets),
                token_bounds[:-1],
                np.diff(token_bounds),
            ]
            yield [batch["doc_id"], batch["text_hash"], *locations]


def _document_key(text_hash: Column) -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), text_hash).alias("key")


def _keys_in_file_order(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and global ``position``, relying on Spark numbering its output files in row order."""
    metadata = docs.metadataColumn("_metadata")
    key = _document_key(F.xxhash64(sanitised_text()))
    keys = materialize_as_parquet(
        docs.select(
            key, metadata.file_path.alias("file"), metadata.row_index.alias("row")
        )
    )
    # The window is unpartitioned but has only one row per file. Sort by length first: part numbers widen at 100,000.
    rows_before = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    file_offsets = materialize_as_parquet(
        keys.groupBy("file").count().select("file", rows_before.alias("before"))
    )
    position = (F.col("before") + F.col("row")).alias("position")
    return keys.join(broadcast_if_small(file_offsets), "file").select("key", position)


class TokenStore:
    """Reader for a completed token store. Opening it fails if the dictionary's hash does not match the manifest."""

    def __init__(self, uri: str):
        self.uri = uri
        self.manifest = Manifest(**json.loads(self._read_file("manifest.json")))
        self.dictionary = self._read_file("dictionary")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(f"the dictionary in {uri} does not match its manifest")

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each document's frame location and ``start``, its global token offset."""
        shards = spark.read.schema(SHARD_LIST_SCHEMA).parquet(
            f"{unquote(self.uri)}/shard_list"
        )
        start = (F.col("tokens_before") + F.col("first_token")).alias("start")
        joined = self._frames(spark).join(broadcast_if_small(shards), "shard")
        return joined.select("doc_id", "shard", "offset", "length", "n_tokens", start)

    def reading_order(self, docs: DataFrame) -> DataFrame:
        """Return the frame location for each row of a Parquet table of documents, sorted by row ``position``.

        Frames are stored in ``doc_id`` order. The result lets a data loader read them in another order, such as a mix
        of sources, without re-tokenizing. Duplicate rows map to the same frame, and documents missing from the store
        are null except for ``position``. Extra columns are ignored, and empty input returns an empty result. Texts are
        hashed and never shuffled.
        """
        keyed_frames = self._frames(docs.sparkSession).select(
            "*", _document_key(F.col("text_hash"))
        )
        doc_keys = _keys_in_file_order(docs)
        unique_frames = keep_first(keyed_frames, ["key"], ["shard", "offset"])
        joined = skew_join(
            doc_keys, unique_frames, ["key"], "left", find_hot_keys(doc_keys, ["key"])
        )
        return joined.select(
            "position", "doc_id", "shard", "offset", "length", "n_tokens"
        ).orderBy("position")

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for each document, optionally filtered by a predicate on the index.

        Only matching frames are fetched and decompressed.
        """

        def to_ids_column(arrays: list[np.ndarray]) -> list[pa.Array]:
            return [
                to_list_array(
                    np.concatenate(arrays, dtype=np.int32),
                    sizes_to_bounds(list(map(len, arrays))),
                )
            ]

        index = self.index(spark)
        return self._decode(
            index if where is None else index.filter(where),
            to_ids_column,
            "ids array<int>",
        )

    def checksums(self, spark: SparkSession) -> DataFrame:
        """Decode every frame and return ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as uint32."""

        def compute_checksums(arrays: list[np.ndarray]) -> list[list[int]]:
            return [
                [len(ids) for ids in arrays],
                [zlib.crc32(ids.astype("<u4")) for ids in arrays],
            ]

        return self._decode(
            self.index(spark), compute_checksums, "n_tokens long, ids_crc32 long"
        )

    def _frames(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{unquote(self.uri)}/index")

    def _decode(
        self,
        index: DataFrame,
        to_columns: Callable[[list[np.ndarray]], list],
        columns_ddl: str,
    ) -> DataFrame:
        ship_package(index.sparkSession)
        schema = f"doc_id long, start long, {columns_ddl}"
        arrow_schema = parse_arrow_schema(schema)

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in chain.from_iterable(map(_coalesce_frame_reads, batches)):
                ids = self.read_frames(
                    rows["shard"][0].as_py(),
                    rows["offset"][0].as_py(),
                    rows["length"].to_numpy(),
                )
                yield pa.record_batch(
                    [rows["doc_id"], rows["start"], *to_columns(ids)], arrow_schema
                )

        return index.mapInArrow(decode, schema)

    def read_frames(
        self, shard: str, offset: int, lengths: list[int]
    ) -> list[np.ndarray]:
        """Fetch the token ids of consecutive documents in one range read. Data loaders can call this without Spark."""
        bounds = sizes_to_bounds(lengths).tolist()
        data = memoryview(self._read_file(f"shards/{shard}", offset, bounds[-1]))
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress
        return [
            np.frombuffer(decompress(data[start:end]), self.manifest.id_type)
            for start, end in pairwise(bounds)
        ]

    def _read_file(
        self, name: str, offset: int = 0, length: int | None = None
    ) -> bytes:
        file_system, root = _resolve_filesystem(self.uri)
        with file_system.open_input_file(f"{root}/{name}") as file:
            return file.read_at(file.size() if length is None else length, offset)


def _coalesce_frame_reads(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into runs of contiguous frames that each fit in one range read of bounded size."""
    offsets, lengths, token_counts = (
        index[name].to_numpy() for name in ("offset", "length", "n_tokens")
    )
    continues_run = (
        (
            np.diff(index["shard"].dictionary_encode().indices.to_numpy(), prepend=-1)
            == 0
        )
        & (offsets == np.roll(offsets + lengths, 1))
        & (np.diff(np.cumsum(token_counts) // _TOKENS_PER_READ, prepend=-1) == 0)
    )
    return (
        index[start:end]
        for start, end in pairwise(
            [*np.flatnonzero(~continues_run).tolist(), len(index)]
        )
    )


def write_token_store(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    end_id: int | None = None,
    dictionary_rows: int = 1000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` if given, and write a new store to ``path``.

    The dictionary is trained on at most ``dictionary_rows`` documents, which affects only the compression ratio. Null
    text is treated as empty. Rows with duplicate ids are all stored, ordered by text hash, and null ids sort last.
    Extra columns are ignored, and empty input produces an empty store. Raises ``FileExistsError`` if ``path`` exists.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists; a token store needs a new folder")
    (folder / "shards").create()
    uri = folder.uri()
    encoder_bc = spark.sparkContext.broadcast(encoder)
    index_schema = parse_arrow_schema(INDEX_SCHEMA)
    id_type = "<u2" if max(encoder.highest_id, end_id or 0) < 2**16 else "<u4"
    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text())

    def build_training_chunks(batch: pa.Array) -> list[list[list[bytes]]]:
        step = DICTIONARY_SAMPLE_BYTES
        payloads = _serialise_tokens(encoder_bc.value, batch, id_type, end_id)
        return [
            [
                [
                    payload[start : start + step]
                    for start in range(0, len(payload), step)
                ]
                for payload in payloads
            ]
        ]

    sample = sample_by_label(
        texts, texts.withColumn("label", F.lit(0)), dictionary_rows
    )
    chunks = with_text_results(
        sample, build_training_chunks, "arrays array<binary>"
    ).select(F.explode("arrays").alias("ids"))
    sampled_chunks = (
        chunks.distinct().orderBy(F.xxhash64("ids")).limit(DICTIONARY_SAMPLE_ROWS)
    )
    dictionary = train_dictionary([bytes(row.ids) for row in sampled_chunks.collect()])

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        serialised = (
            (rows, _serialise_tokens(encoder_bc.value, rows["text"], id_type, end_id))
            for rows in sub_batches
        )
        for columns in _write_shard(
            serialised, uri, dictionary, np.dtype(id_type).itemsize
        ):
            yield pa.record_batch(columns, index_schema)

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = hashed.repartitionByRange(
        get_write_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_docs.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(
        (folder / "index").path
    )

    # The window is unpartitioned but has only one row per shard.
    index = spark.read.schema(INDEX_SCHEMA).parquet((folder / "index").path)
    shard_sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    tokens_before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", tokens_before.alias("tokens_before")).write.parquet(
        (folder / "shard_list").path
    )

    digests = (
        hashlib.sha256(content).hexdigest()
        for content in (dictionary, encoder.definition.encode())
    )
    (folder / "dictionary").write_bytes(dictionary)
    (folder / "manifest.json").write_bytes(
        json.dumps(asdict(Manifest(id_type, end_id, *digests))).encode()
    )
    return TokenStore(uri)
