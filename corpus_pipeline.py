"""Corpus pipeline: language filtering, near-deduplication, benchmark decontamination, source mixing and tokenisation.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back, so losing an
executor never triggers recomputation of an earlier stage.

All stages process full texts of any length and return empty output for empty input. All but the last return the
retained rows unchanged, including any extra columns regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftree.llm.decontamination import drop_contaminated
from rooftree.llm.jobs import BENCHMARK, DOCUMENTS, export_and_verify
from rooftree.llm.language import filter_by_language, train_language_model
from rooftree.llm.mixing import mix_sources
from rooftree.llm.simhash import drop_near_duplicates
from rooftree.llm.token_store import TokenStore
from rooftree.sources.folders import Folder
from rooftree.sources.warehouse import Warehouse

READING_ORDER_TABLE = "reading_order"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and drop texts that it cannot classify confidently.

    Null texts, empty texts and texts without letters are dropped. Rows with no label or id are classified like any
    other, and duplicate rows get the same outcome.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Exact duplicate rows are reduced to one, null ids sort last, and all null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Ids are ignored, and duplicate rows get the same outcome.
    """
    return drop_contaminated(docs, Warehouse(spark, sf_dir).read(BENCHMARK))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, keeping as many documents as the target weights allow. Large sources are downsampled.

    Null is treated as a separate source. Every row counts as one document, including duplicates and rows with no text
    or id.
    """
    return mix_sources(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a token store, by default to the shared folder, and return a read-back report for each document.

    A null or empty text is stored as just the end-of-document token. Duplicate rows are all stored, and null ids sort
    last.
    """
    return export_and_verify(docs, out_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_id_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return one row per document in the token files.

    Each stage writes a table named after it to ``out_dir``, which defaults to a new directory in the cluster's shared
    folder. The token store is the latest ``tokens/version-*`` there. The store is sorted by id, so the
    ``reading_order`` table lists its frames in mixing order for training. Rerunning with the same ``out_dir`` skips
    completed stages.
    """
    output = Warehouse.for_output(spark, out_dir)
    docs = Warehouse(spark, sf_dir).read(DOCUMENTS)
    tokens_dir = Folder(spark, output.root) / "tokens"
    stage_kwargs = {write_token_files: {"out_dir": tokens_dir.next_version().path}}
    for name, stage in STAGES:
        if not output.has_version(name):
            output.replace(
                name, stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
            )
        docs = output.read(name)
    if not output.has_version(READING_ORDER_TABLE):
        output.replace(
            READING_ORDER_TABLE,
            TokenStore(tokens_dir.newest_version().uri()).reading_order(
                output.read("source_mixing")
            ),
        )
    return docs
