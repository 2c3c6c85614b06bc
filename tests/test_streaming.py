"""Tests that streaming output is independent of batch boundaries and exactly-once across a crash and restart."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from rooftree.operators.bands import STANDARD_BANDS
from rooftree.plans.cleaning import REJECTED_LISTINGS
from rooftree.sources.audit_folder import AuditFolder
from rooftree.sources.schemas import (
    ACTIVITY_LOG,
    BAND_MIX,
    CITIES,
    COUNTED_SIGHTINGS,
    FETCH_LOG,
    FRESH_LISTINGS,
    HOUSE_TYPES,
    LATE_LISTINGS,
    LATEST_PRICES,
    MODEL_TABLES,
    PROPERTIES,
    RAW_CARDS,
    RAW_LISTINGS,
    SCHEMAS,
    STATES,
)
from rooftree.streaming import jobs, jobs_sql, runner
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.stops import SimulatedCrash, crash_after_write
from tests.tables import make_raw_row, read_rows, write_parquet_file


class StreamInputDir:
    """A streaming source directory that tests write Parquet files to, with increasing modification times."""

    def __init__(self, root: Path):
        self.root = str(root)
        self.delivered = 0

    def deliver(self, table: str, rows: list) -> None:
        self.delivered += 1
        file = Path(self.root, f"{table}.parquet", f"part-{self.delivered}.parquet")
        write_parquet_file(file, rows, SCHEMAS[table])
        os.utime(file, (self.delivered, self.delivered))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputDir:
    return StreamInputDir(tmp_path / "inbox")


@pytest.fixture
def run_with_crash(spark, inbox, out) -> Callable:
    """Return a runner that splits rows into three files, crashes the job on the second, and restarts it to finish."""

    def run(job: Callable, table: str, rows: list, crash, **options):
        chunk_size = len(rows) // 3
        inbox.deliver(table, rows[:chunk_size])
        job(spark, inbox.root, out.root, **options)
        inbox.deliver(table, rows[chunk_size : 2 * chunk_size])
        inbox.deliver(table, rows[2 * chunk_size :])
        with crash, pytest.raises(StreamingQueryException, match="stopped at"):
            job(spark, inbox.root, out.root, files_per_batch=1, **options)
        job(spark, inbox.root, out.root, files_per_batch=1, **options)
        return job(spark, inbox.root, out.root, **options)

    return run


def read_in_arrival_order(data_dir: str, table: str) -> list:
    return sorted(read_rows(data_dir, table), key=lambda row: row[0])


def read_shuffled(data_dir: str, table: str) -> list:
    rows = read_rows(data_dir, table)
    return Random(1).sample(rows, len(rows))


def assert_one_row_per_house_and_day(result_df, raw: list) -> None:
    candidates = {
        (house_id, row.scraped_at.date(), *row[:5])
        for row in raw
        if (house_id := brute_force.house_id(row.links))
    }
    actual = result_df.collect()
    assert set(actual) <= candidates
    assert_rows_equal([row[:2] for row in actual], {row[:2] for row in candidates})


def test_crawl_pages_in_single_batch(spark, data_dir):
    expected = brute_force.build_card_rows(
        brute_force.get_successful_searches(read_rows(data_dir, FETCH_LOG))
    )
    assert_rows_equal(jobs.stream_crawl_pages(spark, data_dir), expected)


def test_crawl_pages_recovers_from_crash(run_with_crash, awkward_dir):
    log = read_shuffled(awkward_dir, FETCH_LOG)
    cards_df = run_with_crash(
        jobs.stream_crawl_pages, FETCH_LOG, log, crash_after_write(RAW_CARDS)
    )
    assert_rows_equal(
        cards_df, brute_force.build_card_rows(brute_force.get_successful_searches(log))
    )


def test_model_load_recovers_from_crash_between_properties_and_details_writes(
    run_with_crash, inbox, out, awkward_dir
):
    for table in MODEL_TABLES:
        inbox.deliver(table, read_rows(awkward_dir, table))
    raw = read_in_arrival_order(awkward_dir, RAW_LISTINGS)
    inserted_df = run_with_crash(
        jobs.stream_load_model, RAW_LISTINGS, raw, crash_after_write(PROPERTIES)
    )
    assert_matches_sql(inserted_df, jobs_sql.STREAM_LOAD_MODEL, awkward_dir)
    for table in MODEL_TABLES:
        assert set(read_rows(awkward_dir, table)) <= set(out.read(table).collect())


def test_invalid_duplicate_is_quarantined_without_blocking_valid_row(
    spark, make_dir, out
):
    raw = [
        make_raw_row(1, "a", "$--"),
        make_raw_row(2, "a", "-$5"),
        make_raw_row(3, "a", "$7"),
        make_raw_row(4, "a"),
        make_raw_row(5, None),
    ]
    inserted_df = jobs.stream_load_model(
        spark, make_dir(raw_listings=raw, model_house_types=STANDARD_BANDS), out.root
    )
    assert_rows_equal(inserted_df.select("house_id", "price"), [("a", 7.0)])
    rejected_df = out.read(REJECTED_LISTINGS).select("ingest_seq", "reason")
    assert_rows_equal(
        rejected_df, [(1, "bad_price"), (2, "no_band"), (5, "no_house_id")]
    )


@pytest.mark.parametrize("cuts", [(), (1,), (2,), (1, 2, 3)], ids=str)
def test_stored_locations_and_rejects_are_independent_of_batch_boundaries(
    spark, inbox, out, cuts
):
    initial_tables = {
        HOUSE_TYPES: STANDARD_BANDS,
        PROPERTIES: [("known", 1.0, 1.0, None, None, None, None)],
    }
    for table in MODEL_TABLES:
        inbox.deliver(table, initial_tables.get(table, []))
    no_band_row = make_raw_row(2, "x", "-$5", "1 A St, Ghost, ZE 12345")
    raw = [make_raw_row(1, "known", address="1 A St, Newtown, QA 12345"), no_band_row]
    raw += [make_raw_row(3, "x", address="1 A St, Real, XO 12345"), no_band_row]
    for start, end in pairwise([0, *cuts, len(raw)]):
        inbox.deliver(RAW_LISTINGS, raw[start:end])
    inserted_df = jobs.stream_load_model(spark, inbox.root, out.root, files_per_batch=1)
    assert_rows_equal(inserted_df.select("house_id", "city_key"), [("x", "real")])
    locations_df = (
        out.read(CITIES).join(out.read(STATES), "state_id").select("state", "city")
    )
    assert_rows_equal(
        locations_df, [("QA", "Newtown"), ("ZE", "Ghost"), ("XO", "Real")]
    )
    assert_rows_equal(
        out.read(REJECTED_LISTINGS).select("ingest_seq", "reason"), [(2, "no_band")]
    )


def test_latest_prices_recovers_from_crash(run_with_crash, awkward_dir):
    raw = read_shuffled(awkward_dir, RAW_LISTINGS)
    crash = crash_after_write(LATEST_PRICES, "replace")
    latest_df = run_with_crash(jobs.stream_latest_prices, RAW_LISTINGS, raw, crash)
    assert_matches_sql(latest_df, jobs_sql.STREAM_LATEST_PRICES, awkward_dir)


def test_latest_prices_has_one_row_per_house_after_each_batch(spark, inbox, out):
    steps = [
        (
            [make_raw_row(1, "h", "$100", at="2024-02-01"), make_raw_row(2, "g", "$7")],
            [("h", 100), ("g", 7)],
        ),
        ([make_raw_row(3, "h", "$200", at="2024-03-01")], [("h", 200), ("g", 7)]),
        (
            [make_raw_row(4, "h", "$50", at="2024-01-01"), make_raw_row(5, "n", "$9")],
            [("h", 200), ("g", 7), ("n", 9)],
        ),
    ]
    for rows, expected in steps:
        inbox.deliver(RAW_LISTINGS, rows)
        jobs.stream_latest_prices(spark, inbox.root, out.root)
        assert_rows_equal(out.read(LATEST_PRICES).select("house_id", "price"), expected)


@pytest.mark.parametrize("table", [COUNTED_SIGHTINGS, BAND_MIX])
def test_band_mix_recovers_from_crash(run_with_crash, inbox, awkward_dir, table):
    inbox.deliver(HOUSE_TYPES, read_rows(awkward_dir, HOUSE_TYPES))
    raw = read_shuffled(awkward_dir, RAW_LISTINGS)
    crash = crash_after_write(table, "append", "replace")
    band_mix_df = run_with_crash(jobs.stream_band_mix, RAW_LISTINGS, raw, crash)
    assert_matches_sql(band_mix_df, jobs_sql.STREAM_BAND_MIX, awkward_dir)


@contextmanager
def stopping_after_recording() -> Iterator[None]:
    original_record = AuditFolder.record

    def record_and_crash(audit_folder, requests):
        original_record(audit_folder, requests)
        raise SimulatedCrash("stopped at the audit folder")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AuditFolder, "record", record_and_crash)
        yield


def test_audit_capture_recovers_from_crash(run_with_crash, awkward_dir):
    log = read_shuffled(awkward_dir, ACTIVITY_LOG)
    audit_df = run_with_crash(
        jobs.stream_capture_audit, ACTIVITY_LOG, log, stopping_after_recording()
    )
    assert_matches_sql(audit_df, jobs_sql.STREAM_CAPTURE_AUDIT, awkward_dir)


def test_daily_sightings_in_single_batch(spark, data_dir):
    assert_one_row_per_house_and_day(
        jobs.stream_daily_sightings(spark, data_dir), read_rows(data_dir, RAW_LISTINGS)
    )


@pytest.mark.parametrize(
    "on_disk", [False, True], ids=["state in memory", "state on disk"]
)
def test_daily_sightings_recovers_from_crash(
    run_with_crash, sample_dir, out, monkeypatch, on_disk
):
    monkeypatch.setattr(runner, "is_single_process", lambda _: not on_disk)
    raw = read_in_arrival_order(sample_dir, RAW_LISTINGS)
    sightings_df = run_with_crash(
        jobs.stream_daily_sightings,
        RAW_LISTINGS,
        raw,
        crash_after_write(jobs.DAILY_SIGHTINGS),
    )
    assert_one_row_per_house_and_day(sightings_df, raw)
    assert any(Path(out.root).rglob("*.changelog")) == on_disk


def test_watermark_accepts_rows_exactly_thirty_days_late_and_evicts_older_state(
    spark, inbox, out
):
    inbox.deliver(
        RAW_LISTINGS,
        [
            make_raw_row(1, "old", at="2024-01-05"),
            make_raw_row(2, "seen", at="2024-03-01 00:00:01"),
        ],
    )
    inbox.deliver(RAW_LISTINGS, [make_raw_row(3, "newest", at="2024-03-31 23:59:59")])
    jobs.stream_daily_sightings(spark, inbox.root, out.root, files_per_batch=1)
    late_timestamp = "2024-03-01 23:59:59"
    inbox.deliver(
        RAW_LISTINGS,
        [
            make_raw_row(4, "late", at=late_timestamp),
            make_raw_row(5, "seen", at=late_timestamp),
        ],
    )
    sightings_df = jobs.stream_daily_sightings(spark, inbox.root, out.root)
    assert sorted(row.ingest_seq for row in sightings_df.collect()) == [1, 2, 3, 4]
    for operator_id in (0, 1):
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        state_keys_df = (
            reader.load(f"{out.root}/checkpoints/{jobs.DAILY_SIGHTINGS}")
            .select("key.house_id")
            .distinct()
        )
        assert_rows_equal(state_keys_df, [("seen",), ("newest",), ("late",)])


def test_duplicates_are_dropped_within_delay_and_emitted_after_it(spark, inbox, out):
    batches = [
        [make_raw_row(1, "a", at="2024-01-01")] * 3
        + [make_raw_row(2, None, at="2024-01-01")],
        [make_raw_row(3, "a", at="2024-01-07"), make_raw_row(4, "b", at="2024-01-20")],
        [make_raw_row(5, "a", at="2024-01-21"), make_raw_row(6, "b", at="2024-01-21")],
    ]
    for rows in batches:
        inbox.deliver(RAW_LISTINGS, rows)
        deduped_df = jobs.stream_deduplicate(spark, inbox.root, out.root, delay_days=7)
    assert_rows_equal(
        deduped_df.select("house_id", "ingest_seq"), [("a", 1), ("b", 4), ("a", 5)]
    )


@pytest.mark.parametrize("batches", [1, 3, 12])
def test_deduplication_matches_row_by_row_reference_for_any_batch_count(
    spark, inbox, out, small_dir, batches
):
    raw = read_in_arrival_order(small_dir, RAW_LISTINGS)
    expected_by_house = defaultdict(list)
    for row in raw:
        house_id = brute_force.house_id(row.links)
        if house_id and all(
            abs((row.scraped_at.date() - other.scraped_at.date()).days) >= 30
            for other in expected_by_house[house_id]
        ):
            expected_by_house[house_id].append(row)
    for batch in range(batches):
        inbox.deliver(
            RAW_LISTINGS,
            raw[batch * len(raw) // batches : (batch + 1) * len(raw) // batches],
        )
    deduped_df = jobs.stream_deduplicate(spark, inbox.root, out.root, files_per_batch=1)
    assert_rows_equal(
        deduped_df,
        [
            (house_id, *row)
            for house_id, rows in expected_by_house.items()
            for row in rows
        ],
    )
    assert out.read(LATE_LISTINGS).isEmpty()


def test_late_rows_are_written_exactly_once_after_crash(run_with_crash, out):
    raw = [
        make_raw_row(1, "a", at="2024-01-01"),
        make_raw_row(2, "a", at="2024-06-11 23:00"),
    ]
    raw += [
        make_raw_row(3, "in_time", at="2024-06-01"),
        make_raw_row(4, "too_late", at="2024-05-31 23:59"),
    ]
    raw += [
        make_raw_row(5, "a", at="2024-06-05"),
        make_raw_row(6, "a", at="2024-06-04 23:59"),
    ]
    crash = crash_after_write(FRESH_LISTINGS)
    deduped_df = run_with_crash(
        jobs.stream_deduplicate, RAW_LISTINGS, raw, crash, delay_days=7, late_days=10
    )
    assert sorted(row.ingest_seq for row in deduped_df.collect()) == [1, 2, 3, 6]
    assert_rows_equal(out.read(LATE_LISTINGS), [("too_late", *raw[3])])


def test_single_process_caps_state_partitions_at_core_count(
    spark, inbox, out, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "2000"})
    inbox.deliver(RAW_LISTINGS, [make_raw_row(1, "a"), make_raw_row(2, "a")])
    assert jobs.stream_daily_sightings(spark, inbox.root, out.root).count() == 1
    state_metadata_df = spark.read.format("state-metadata").load(
        f"{out.root}/checkpoints/{jobs.DAILY_SIGHTINGS}"
    )
    assert {row.numPartitions for row in state_metadata_df.collect()} == {
        spark.sparkContext.defaultParallelism
    }
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
