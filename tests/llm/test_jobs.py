"""Test the corpus jobs and pipeline on the sample tables."""

import zlib
from itertools import accumulate
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rooftree import cli
from rooftree.llm import jobs, jobs_sql
from rooftree.llm.mixing import schedule_sources
from rooftree.sources.scratch import materialize_as_parquet
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import test_backoff, test_decontamination
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_simhash import brute_force_groups
from tests.llm.test_tokens import reference_token_ids
from tests.stops import SimulatedCrash, crash_before_write
from tests.tables import read_rows, write_parquet_file

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


def read_document_texts(data_dir: str) -> list[tuple]:
    return [row[:2] for row in read_rows(data_dir, jobs.DOCUMENTS)]


def compute_token_digests(rows: list[tuple]) -> list[tuple]:
    encoded = (
        (doc_id, reference_token_ids(jobs.TRAINING_TOKENIZER, text))
        for doc_id, text in sorted(rows)
    )
    token_arrays = {doc_id: np.array([*ids, 2], "<u4") for doc_id, ids in encoded}
    offsets = accumulate(map(len, token_arrays.values()), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(token_arrays.items(), offsets)
    ]


@pytest.mark.parametrize(
    ("job", "table", "truth", "prediction", "folds", "fold"),
    [
        (jobs.document_languages, jobs.DOCUMENTS, "lang", "lang_pred", 3, 1),
        (jobs.document_quality, jobs.LABELS, "quality", "predicted", 4, 2),
        (jobs.document_toxicity, jobs.LABELS, "toxic", "predicted", 5, 0),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_held_out_accuracy(
    spark, sample_dir, job, table, truth, prediction, folds, fold
):
    labels = {row.doc_id: getattr(row, truth) for row in read_rows(sample_dir, table)}
    rows = job(spark, sample_dir).collect()
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, _ in read_document_texts(sample_dir)
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(
            row[prediction] == labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in labels
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact copies", "benchmark overlap"],
)
def test_job_matches_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), statement, sample_dir)


def test_near_duplicates_match_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(
            read_document_texts(sample_dir)
        )
    ]
    assert_rows_equal(jobs.near_copies(spark, sample_dir), expected)


def test_language_model_scores_match_brute_force(spark, small_dir):
    assert_rows_equal(
        jobs.language_model_scores(spark, small_dir),
        test_backoff.brute_force_scores(read_document_texts(small_dir), None, 3),
    )


def test_source_mix_assigns_unique_positions(spark, small_dir):
    assert len(
        {row.position for row in jobs.source_mix(spark, small_dir).collect()}
    ) == len(read_document_texts(small_dir))


def test_cli_accepts_source_weights(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    output_path = str(tmp_path / "mix")
    cli.main(
        [
            "--save",
            output_path,
            "source_mix",
            small_dir,
            "--weights",
            '{"src0": 3, "src1": 1}',
        ],
        modules=[jobs],
    )
    mix = (
        spark.read.parquet(output_path)
        .filter("selected")
        .groupBy("source", "weight")
        .agg(F.count_distinct("block"))
    )
    assert_rows_equal(mix, [("src0", 0.75, 3), ("src1", 0.25, 1)])


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [(jobs.document_languages, 3, 1), (jobs.document_quality, 4, 2)],
    ids=["lang", "quality"],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, small_dir, tmp_path, job, folds, fold
):
    def is_held_out(row: tuple) -> bool:
        return zlib.crc32(str(row.doc_id).encode()) % folds == fold

    docs = [
        row._replace(source=None, n_chars=0)
        for row in reversed(read_rows(small_dir, jobs.DOCUMENTS))
    ]
    docs = [row._replace(lang="xx") if is_held_out(row) else row for row in docs]
    labels = [
        (row.doc_id, row.quality ^ is_held_out(row))
        for row in read_rows(small_dir, jobs.LABELS)
    ]
    write_parquet_file(
        tmp_path / "documents.parquet",
        docs,
        f"doc_id long, text string, {EXTRA_COLUMNS_SCHEMA}",
    )
    write_parquet_file(tmp_path / "labels.parquet", labels, "doc_id long, quality int")
    assert_rows_equal(job(spark, str(tmp_path)), job(spark, small_dir))


def test_token_files_and_counts(spark, small_dir):
    rows = read_document_texts(small_dir)
    assert_rows_equal(jobs.token_files(spark, small_dir), compute_token_digests(rows))
    counts = [
        (
            doc_id,
            len(text.encode()),
            len(reference_token_ids(jobs.COUNTING_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        jobs.token_counts(spark, small_dir).drop("n_splices"),
        [(*row, row[2] > 1024) for row in counts],
    )


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    sample = read_rows(small_dir, jobs.DOCUMENTS)
    rows = [
        row._replace(
            doc_id=row.doc_id + 10, source="hot" if row.doc_id % 2 else row.source
        )
        for row in sample
    ]
    edge_case_rows = [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + edge_case_rows, EXTRA_COLUMNS_SCHEMA)
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, small_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(docs.select("doc_id", "text", "source").collect())
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs

    assert all(any(map(str.isalpha, row.text)) for row in language_filtered)
    assert {row[0] for row in rows if len(row[1]) > 100} <= {
        row.doc_id for row in language_filtered
    }
    groups = brute_force_groups([row[:2] for row in language_filtered])
    assert {row.doc_id for row in deduplicated} == {
        group_id for _, _, group_id in groups
    } and len(deduplicated) < len(language_filtered)
    overlaps = test_decontamination.brute_force_contamination(
        [row.text for row in deduplicated], read_rows(small_dir, jobs.BENCHMARK), 10
    )
    assert_rows_equal(
        decontaminated,
        [row for row, (_, n_hit, _) in zip(deduplicated, overlaps) if not n_hit],
    )
    n_hot_before, n_hot_after = (
        sum(row.source == "hot" for row in stage_rows)
        for stage_rows in (decontaminated, mixed)
    )
    assert (
        len(decontaminated) < len(deduplicated)
        and set(mixed) < set(decontaminated)
        and n_hot_after < n_hot_before / 2
    )
    tokenized = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert_rows_equal(
        tokenized.drop("start"),
        [(row.doc_id, *compute_token_digests([row[:2]])[0][2:]) for row in mixed],
    )


def test_pipeline_reading_order_matches_source_mix(spark, small_dir, out):
    tokenized = corpus_pipeline.run(spark, small_dir, out.root)
    mix = (
        schedule_sources(out.read("benchmark_decontamination"))
        .filter("selected")
        .orderBy("position")
    )
    reading_order = out.read(corpus_pipeline.READING_ORDER_TABLE)
    assert_rows_equal(
        reading_order.select("position", "doc_id"),
        list(enumerate(row.doc_id for row in mix.collect())),
    )
    assert_rows_equal(
        reading_order.select("doc_id", "n_tokens"),
        tokenized.select("doc_id", "n_tokens"),
    )


def test_pipeline_resumes_after_crash_on_empty_input(spark, tmp_path, out):
    write_parquet_file(
        tmp_path / "documents.parquet",
        [],
        f"doc_id long, text string, {EXTRA_COLUMNS_SCHEMA}",
    )
    write_parquet_file(tmp_path / "benchmark.parquet", [], "item_id long, text string")
    with crash_before_write("source_mixing", "replace"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), out.root)
    with crash_before_write("language_id", "replace"):
        assert corpus_pipeline.run(spark, str(tmp_path), out.root).collect() == []
    assert Path(out.root, "tokens/version-00000001/manifest.json").exists()
