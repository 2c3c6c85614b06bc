"""Jobs that run the corpus operators on a data directory with production settings.

The jobs read the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Each returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.backoff import score_backoff
from rooftree.llm.decontamination import find_overlaps
from rooftree.llm.exact_dedup import find_exact_duplicates
from rooftree.llm.language import identify_language, train_language_model
from rooftree.llm.mixing import schedule_sources
from rooftree.llm.quality import train_quality_model, score_quality
from rooftree.llm.simhash import find_near_duplicates
from rooftree.llm.token_counts import count_tokens
from rooftree.llm.token_store import write_token_store
from rooftree.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from rooftree.llm.toxicity import train_toxicity_model, score_toxicity
from rooftree.sources.scratch import resolve_output_dir
from rooftree.sources.warehouse import Warehouse

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def held_out(folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, assigned by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    warehouse = Warehouse(spark, data_dir)
    is_holdout = held_out(3, 1)
    model = train_language_model(warehouse.read(DOCUMENTS).filter(~is_holdout))
    predictions = identify_language(warehouse.read_spread(DOCUMENTS), model)
    return predictions.select(
        "doc_id", is_holdout, "lang_pred", "score", "bits_per_letter"
    )


def _read_training_labels(
    warehouse: Warehouse, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        warehouse.read(LABELS)
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _to_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_holdout,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels.

    Size class is the only metadata feature, to avoid biasing scores by source or language.
    """
    warehouse = Warehouse(spark, data_dir)
    is_holdout = held_out(4, 2)
    metadata_cols = {"size_class": F.floor(F.log2(F.length("text")))}
    labels = _read_training_labels(warehouse, "quality", is_holdout)
    model = train_quality_model(
        warehouse.read(DOCUMENTS).withColumns(metadata_cols),
        labels,
        metadata=list(metadata_cols),
    )
    return _to_predictions(
        score_quality(
            warehouse.read_spread(DOCUMENTS).withColumns(metadata_cols), model
        ),
        is_holdout,
        threshold,
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    warehouse = Warehouse(spark, data_dir)
    is_holdout = held_out(5, 0)
    model = train_toxicity_model(
        warehouse.read(DOCUMENTS), _read_training_labels(warehouse, "toxic", is_holdout)
    )
    return _to_predictions(
        score_toxicity(warehouse.read_spread(DOCUMENTS), model), is_holdout, threshold
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return score_backoff(Warehouse(spark, data_dir).read_spread(DOCUMENTS))


def source_mix(
    spark: SparkSession, data_dir: str, weights: dict | None = None
) -> DataFrame:
    """Assign each document a position in a training order that interleaves the sources by weight.

    By default, sources larger than the mean are downsampled and the rest are used in full.
    """
    return schedule_sources(
        Warehouse(spark, data_dir).read(DOCUMENTS).select("doc_id", "source"), weights
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and digest of the matching item ids."""
    warehouse = Warehouse(spark, data_dir)
    return find_overlaps(
        warehouse.read_spread(DOCUMENTS).select("doc_id", "text"),
        warehouse.read(BENCHMARK),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by transitively linking SimHash fingerprints within a Hamming distance of three."""
    clusters = find_near_duplicates(Warehouse(spark, data_dir).read_spread(DOCUMENTS))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and mark one per group to keep."""
    return find_exact_duplicates(Warehouse(spark, data_dir).read(DOCUMENTS))


def export_and_verify(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each document's position, length and checksum."""
    spark = docs.sparkSession
    encoder = TextEncoder(resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    return write_token_store(
        docs, encoder, resolve_output_dir(spark, out_dir), END_OF_DOCUMENT_ID
    ).checksums(spark)


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as compressed token ids and return a per-document summary of the written files."""
    return export_and_verify(
        Warehouse(spark, data_dir).read(DOCUMENTS), out_dir, tokenizer_dir
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    encoder = TextEncoder(resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return count_tokens(
        Warehouse(spark, data_dir).read_spread(DOCUMENTS), encoder
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_splices",
    )
