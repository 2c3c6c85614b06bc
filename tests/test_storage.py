"""Tests for warehouse tables, the shared checkpoint directory, snapshots and the relational database."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rooftree.plans import backups
from rooftree.sources import scratch
from rooftree.sources.schemas import RAW_LISTINGS, STATES
from rooftree.sources.snapshots import NoFullSnapshotError, SnapshotStore
from rooftree.streaming.runner import append_available
from tests.compare import assert_rows_equal
from tests.tables import create_df, make_raw_row, read_rows


def create_failing_df(spark):
    """Return a DataFrame that raises an error only when its last partition is computed."""
    id_col = F.when(F.col("id") == 39, F.raise_error("boom")).otherwise(F.col("id"))
    return spark.range(40, numPartitions=4).select(id_col.alias("id"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_and_replace(spark, out):
    out.append("numbers", spark.range(2))
    for batch_df in (spark.range(2, 3), spark.range(50, 60)):
        assert ids(out.append("numbers", batch_df, "named")) == [2]
    previous_df = out.read("numbers")
    assert ids(out.read("numbers", without_batch="named")) == [0, 1]
    out.replace("numbers", previous_df.filter("id > 0"))
    out.append("numbers", spark.range(7, 8))
    assert ids(out.read("numbers")) == [1, 2, 7]
    assert ids(previous_df) == [0, 1, 2]


@pytest.mark.parametrize("method", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, out, method):
    out.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="boom"):
        getattr(out, method)("numbers", create_failing_df(spark))
    assert ids(out.read("numbers")) == [0, 1]


def test_create_table_preserves_existing_rows(spark, out):
    out.create(STATES)
    assert out.read(STATES).isEmpty()
    out.append(STATES, create_df(spark, [("QA", 1)], "state string, state_id int"))
    out.create(STATES)
    assert_rows_equal(out.read(STATES), [(1, "QA")])


def test_externally_partitioned_table_keeps_partition_column(spark, out):
    states_df = create_df(
        spark, [(1, "QA"), (2, "ZE")], "state_id bigint, state string"
    )
    states_df.write.partitionBy("state").parquet(f"{out.root}/{STATES}.parquet")
    assert_rows_equal(out.read(STATES), states_df)
    assert_rows_equal(append_available(out.stream(STATES), out, "streamed"), states_df)
    with pytest.raises(ValueError, match="partitioned"):
        out.append(STATES, states_df)


def test_empty_append_creates_batch_only_when_named(spark, out):
    assert (
        out.append("numbers", spark.range(0)).collect() == []
        and out.batches("numbers") == []
    )
    assert ids(out.append("numbers", spark.range(1))) == [0]
    out.append("numbers", spark.range(0), "named")
    assert out.has_batch("numbers", "named") and len(out.batches("numbers")) == 2


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert ids(staged_df) == [0, 1, 2] and file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_single_process", lambda _: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="every executor"):
        scratch.get_checkpoint_dir(spark)


def test_listing_excludes_incomplete_and_superseded_snapshots(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    with pytest.raises(Exception, match="boom"):
        store.take_full(
            "weekly", {"good": spark.range(3), "bad": create_failing_df(spark)}
        )
    assert store.listing().isEmpty()
    with pytest.raises(NoFullSnapshotError):
        store.take_differential("daily", {"good": spark.range(4)})

    store.take_full("weekly", {"good": spark.range(3)})
    latest_snapshot = store.take_full("weekly", {"good": spark.range(5)})
    assert store.listing().collect() == [latest_snapshot]
    assert (
        latest_snapshot.kind == "full"
        and latest_snapshot.started_at < latest_snapshot.finished_at
    )
    assert ids(store.restore()["good"]) == [0, 1, 2, 3, 4]


def test_restore_reads_only_latest_differential_and_its_base_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    full_snapshot = store.take_full("weekly", {"numbers": spark.range(4)})
    store.take_differential("monday", {"numbers": spark.range(2, 9)})
    latest_snapshot = store.take_differential("tuesday", {"numbers": spark.range(1, 6)})
    with pytest.raises(Exception, match="boom"):
        store.take_differential("wednesday", {"numbers": create_failing_df(spark)})
    with pytest.raises(ValueError, match="full copy holds"):
        store.take_differential("thursday", {"others": spark.range(1)})

    assert latest_snapshot.base_location == full_snapshot.location
    restored_df = store.restore_verified({"numbers": spark.range(1, 6)})["numbers"]
    assert all(
        full_snapshot.location in file or latest_snapshot.location in file
        for file in restored_df.inputFiles()
    )
    with pytest.raises(ValueError, match="differs"):
        store.restore_verified({"numbers": spark.range(1, 7)})

    store.take_full("weekly", {"numbers": spark.range(1)})
    assert ids(store.restore()["numbers"]) == [0]


def test_all_tables_round_trip_through_full_and_differential_snapshots(
    spark, make_dir, awkward_dir, tmp_path, out
):
    store_dir = str(tmp_path / "store")
    unchanged_rows = read_rows(awkward_dir, RAW_LISTINGS)[:50]
    backups.full_snapshot(
        spark,
        make_dir(raw_listings=[*unchanged_rows, *[make_raw_row(-99, "gone")] * 2]),
        store_dir,
    )
    changes_df = backups.snapshot_changes(spark, awkward_dir, store_dir)
    row_counts = {
        table: len(read_rows(awkward_dir, table)) for table in backups.SNAPSHOT_TABLES
    }
    expected_raw_changes = (
        RAW_LISTINGS,
        row_counts.pop(RAW_LISTINGS) - len(unchanged_rows),
        2,
    )
    assert_rows_equal(
        changes_df,
        [
            expected_raw_changes,
            *((table, count, 0) for table, count in row_counts.items()),
        ],
    )
    backups.restore_tables(spark, store_dir, out.root)
    for table in backups.SNAPSHOT_TABLES:
        assert_rows_equal(out.read(table), read_rows(awkward_dir, table))


def test_retention_lists_complete_snapshots_and_flags_only_expired_differentials(
    spark, tmp_path
):
    store = SnapshotStore(spark, tmp_path)
    empty_df = spark.range(0)
    store.take_full(
        "full",
        {"a": spark.range(3).union(spark.range(1)), "b": empty_df},
        datetime(2025, 1, 1),
    )
    store.take_differential(
        "old", {"a": spark.range(1, 6), "b": empty_df}, datetime(2025, 1, 9, 23, 59, 59)
    )
    store.take_differential(
        "new", {"a": spark.range(3), "b": empty_df}, datetime(2025, 1, 10)
    )
    with pytest.raises(Exception, match="boom"):
        store.take_differential(
            "unfinished",
            {"a": create_failing_df(spark), "b": empty_df},
            datetime(2025, 1, 2),
        )
    report_df = backups.snapshot_retention(
        spark, str(tmp_path), as_of="2025-01-20", keep_days=10
    ).drop("finished_at")
    assert report_df.collect() == [
        ("new", "a", "Differential", "full", 0, 1, 10, False),
        ("new", "b", "Differential", "full", 0, 0, 10, False),
        ("old", "a", "Differential", "full", 3, 2, 10, True),
        ("old", "b", "Differential", "full", 0, 0, 10, True),
        ("full", "a", "Full", None, 4, 0, 19, False),
        ("full", "b", "Full", None, 0, 0, 19, False),
    ]
