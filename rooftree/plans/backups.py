"""Jobs that snapshot and restore the listing tables, and reports on the database server's native backups."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.concurrency import run_concurrently
from rooftree.functions.times import SECONDS_PER_DAY, days, timestamp_literal
from rooftree.operators import backups
from rooftree.operators.rows import create_literal_df, profile_columns, union_all
from rooftree.sources.schemas import (
    ACTIVITY_LOG,
    BACKUP_SETS,
    JOB_RUNS,
    MODEL_TABLES,
    RAW_LISTINGS,
    SCHEMAS,
)
from rooftree.sources.scratch import resolve_output_dir
from rooftree.sources.snapshots import DIFFERENTIAL, SnapshotStore
from rooftree.sources.warehouse import Warehouse

LISTINGS_DATABASE = "listings_db"
BACKUP_JOB = "Weekly Differential Backup"
SNAPSHOT_TABLES = (RAW_LISTINGS, *MODEL_TABLES)


def read_snapshot_tables(source: Warehouse) -> dict[str, DataFrame]:
    """Read the raw and model tables included in every snapshot."""
    return {table: source.read(table) for table in SNAPSHOT_TABLES}


def union_tables(tables: Mapping[str, DataFrame], *leading_cols: str) -> DataFrame:
    """Union the snapshot tables into one DataFrame, with ``table_name`` and ``leading_cols`` as the first columns.

    Missing columns are filled with null. The raw table's price is a string, so it is renamed to ``price_text``.
    """
    dfs = []
    for table in SNAPSHOT_TABLES:
        table_cols = StructType.fromDDL(SCHEMAS[table]).names
        df = tables[table].select(
            F.lit(table).alias("table_name"), *leading_cols, *table_cols
        )
        dfs.append(
            df.withColumnRenamed("price", "price_text") if table == RAW_LISTINGS else df
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def restore_latest_snapshot(
    store: SnapshotStore, target: Warehouse
) -> dict[str, DataFrame]:
    """Restore the latest snapshot to the target warehouse and return the tables as read back from it."""
    restored_tables = store.restore()
    written_dfs = run_concurrently(
        target.spark,
        *(partial(target.replace, table, df) for table, df in restored_tables.items())
    )
    return dict(zip(restored_tables, written_dfs))


def _column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts_df = union_all(
        profile_columns(df).withColumn("table_name", F.lit(table))
        for table, df in tables.items()
    )
    null_count = (F.col("total_rows") - F.col("non_null_rows")).alias("null_count")
    return counts_df.select(
        "table_name", "column_name", F.col("total_rows").alias("row_count"), null_count
    )


def full_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "weekly_full",
) -> DataFrame:
    """Write a full snapshot of the raw and model tables to the snapshot store at ``out_dir``.

    Return row and null counts per column, computed from the written snapshot to verify that it is readable.
    """
    store = SnapshotStore(spark, resolve_output_dir(spark, out_dir))
    return _column_counts(
        store.read(
            store.take_full(name, read_snapshot_tables(Warehouse(spark, data_dir)))
        )
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, out_dir: str, name: str = "weekly_differential"
) -> DataFrame:
    """Write a differential snapshot of the raw and model tables against the latest full snapshot in ``out_dir``.

    Return the number of inserted and deleted rows per table. Fail if the store has no complete full snapshot.
    """
    snapshot = SnapshotStore(spark, out_dir).take_differential(
        name, read_snapshot_tables(Warehouse(spark, data_dir))
    )
    return create_literal_df(
        spark, snapshot.contents, "table_name string, inserts bigint, deletes bigint"
    )


def restore_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the latest snapshot in the store at ``data_dir`` to ``out_dir`` and return row and null counts."""
    return _column_counts(
        restore_latest_snapshot(
            SnapshotStore(spark, data_dir), Warehouse.for_output(spark, out_dir)
        )
    )


def snapshot_retention(
    spark: SparkSession, data_dir: str, as_of: str | None = None, keep_days: int = 30
) -> DataFrame:
    """List the snapshots in the store at ``data_dir`` with per-table counts, newest first. Nothing is deleted.

    A differential snapshot is ``expired`` if it finished more than ``keep_days`` before ``as_of`` (default: now).
    """
    store = SnapshotStore(spark, data_dir)
    report_time = timestamp_literal(as_of)
    age_days = F.timestamp_diff("MICROSECOND", "finished_at", report_time) / (
        SECONDS_PER_DAY * 1e6
    )
    is_past_retention = F.col("finished_at") < report_time - days(keep_days)
    return (
        store.listing()
        .select("*", F.inline_outer("contents"))
        .select(
            F.col("name").alias("snapshot_name"),
            "table_name",
            F.initcap("kind").alias("backup_type"),
            F.regexp_replace("base_location", "/[^/]*$", "").alias("base_name"),
            "finished_at",
            "inserts",
            "deletes",
            F.floor(age_days).cast("int").alias("age_days"),
            ((F.col("kind") == DIFFERENTIAL) & is_past_retention).alias("expired"),
        )
        .orderBy(F.desc("finished_at"), "snapshot_name", "table_name")
    )


def backup_history(
    spark: SparkSession, data_dir: str, database: str = LISTINGS_DATABASE
) -> DataFrame:
    """List a database's backups with their type and files, newest first."""
    return backups.get_backup_history(
        Warehouse(spark, data_dir).read(BACKUP_SETS), database
    )


def expired_snapshots(
    spark: SparkSession, data_dir: str, as_of: str | None = None, keep_days: int = 30
) -> DataFrame:
    """List the differential backups that are past their retention now, or at ``as_of``. Nothing is deleted."""
    return backups.find_expired_differentials(
        Warehouse(spark, data_dir).read(BACKUP_SETS),
        timestamp_literal(as_of),
        keep_days,
    )


def restore_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every differential backup with the full backup that a restore needs. One without a partner is useless."""
    return backups.build_backup_chains(Warehouse(spark, data_dir).read(BACKUP_SETS))


def job_history(
    spark: SparkSession, data_dir: str, job_name: str = BACKUP_JOB
) -> DataFrame:
    """List a scheduled job's runs with their status labels, newest first."""
    return backups.get_job_runs(Warehouse(spark, data_dir).read(JOB_RUNS), job_name)


def missed_backup_weeks(
    spark: SparkSession, data_dir: str, job_name: str = BACKUP_JOB
) -> DataFrame:
    """Find the weeks in which a weekly job had no successful run, whether it failed or did not run at all."""
    return backups.find_weeks_without_success(
        Warehouse(spark, data_dir).read(JOB_RUNS), job_name
    )


def running_backups(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """List the logged backup requests with their progress, optionally filtered to one database."""
    return backups.get_backup_requests(
        Warehouse(spark, data_dir).read(ACTIVITY_LOG), database
    )
