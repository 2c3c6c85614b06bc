"""Reports on a database server's backup catalogue, job log and request log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.times import (
    SECONDS_PER_DAY,
    parse_date_int,
    days,
    seconds_between,
    week_start,
)
from rooftree.operators.ordered import as_of_join
from rooftree.operators.rows import update_where

# Backup type codes and their labels.
FULL, DIFFERENTIAL = "D", "I"
BACKUP_TYPES = {FULL: "Full", DIFFERENTIAL: "Differential"}

# Job run status codes and their labels.
FAILED, SUCCEEDED = 0, 1
RUN_STATUSES = {
    FAILED: "Failed",
    SUCCEEDED: "Succeeded",
    2: "Retry",
    3: "Canceled",
    4: "In Progress",
}


def _equals_ignore_case(column: str, value: str) -> Column:
    return F.lower(column) == value.lower()


def _code_to_label(code: Column, labels: Mapping) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in labels.items() for item in pair)), code
    )


def get_backup_history(backup_sets: DataFrame, database: str) -> DataFrame:
    """Return one row per backup file for the database, newest first."""
    files = backup_sets.filter(_equals_ignore_case("database_name", database)).select(
        "*", F.posexplode("devices").alias("at", "device")
    )
    backup_type = _code_to_label(
        F.lower("type_code"),
        {code.lower(): label for code, label in BACKUP_TYPES.items()},
    )
    return files.select(
        "backup_set_id",
        (F.col("at") + 1).alias("device_no"),
        "started_at",
        "finished_at",
        F.coalesce(backup_type, F.lit("Other")).alias("backup_type"),
        "database_name",
        "device",
        "file_position",
        "set_name",
        "description",
    ).orderBy(F.desc_nulls_last("started_at"), F.desc("backup_set_id"), "device_no")


def find_expired_differentials(
    backup_sets: DataFrame, as_of: Column, retention_days: int
) -> DataFrame:
    """Return differentials that finished more than ``retention_days`` before ``as_of``, with their age in whole days."""
    finished_at = F.col("finished_at")
    age_days = F.floor(seconds_between(finished_at, as_of) / SECONDS_PER_DAY).cast(
        "int"
    )
    expired = backup_sets.filter(
        _equals_ignore_case("type_code", DIFFERENTIAL)
        & (finished_at < as_of - days(retention_days))
    )
    return expired.select(
        "backup_set_id",
        "database_name",
        "finished_at",
        age_days.alias("age_days"),
        "devices",
    )


def build_backup_chains(backup_sets: DataFrame) -> DataFrame:
    """Join each completed differential to its database's latest full backup completed as of the differential's start."""
    completed = backup_sets.dropna(
        subset=["database_name", "started_at", "finished_at"]
    )
    database_key = F.lower("database_name").alias("database_key")
    differentials = completed.filter(
        _equals_ignore_case("type_code", DIFFERENTIAL)
    ).select("backup_set_id", database_key, "started_at")
    full_backups = completed.filter(_equals_ignore_case("type_code", FULL)).select(
        database_key,
        F.col("backup_set_id").alias("full_set_id"),
        F.col("finished_at").alias("full_finished_at"),
    )
    chains = as_of_join(
        differentials,
        full_backups,
        ["database_key"],
        "started_at",
        ["full_finished_at", "full_set_id"],
    )
    return chains.select(
        "backup_set_id", "database_key", "started_at", "full_set_id", "full_finished_at"
    )


def get_job_runs(job_runs: DataFrame, job_name: str) -> DataFrame:
    """Return the runs of all jobs named ``job_name``, newest first, with a status label (null for unknown codes)."""
    status = _code_to_label(F.col("run_status"), RUN_STATUSES).alias("job_status")
    return (
        job_runs.filter(_equals_ignore_case("job_name", job_name))
        .select(
            "run_id", "job_id", "job_name", "run_date", "run_time", status, "message"
        )
        .orderBy(F.desc("run_date"), F.desc("run_time"), F.desc("run_id"))
    )


def find_weeks_without_success(job_runs: DataFrame, job_name: str) -> DataFrame:
    """Return the weeks with no successful run between each job's first and last run. Invalid dates are ignored."""
    status = F.col("run_status")
    weekly_counts = (
        job_runs.filter(_equals_ignore_case("job_name", job_name))
        .withColumn("week_start", week_start(parse_date_int(F.col("run_date"))))
        .dropna(subset="week_start")
        .groupBy("job_id", "week_start")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == FAILED).alias("failed_runs"),
            F.count_if(status == SUCCEEDED).alias("successes"),
        )
    )
    # Fill gaps by exploding each week into itself and the empty weeks after it. The window is over weeks, not runs.
    next_week = F.lead("week_start").over(
        Window.partitionBy("job_id").orderBy("week_start")
    )
    with_gaps = weekly_counts.withColumn(
        "empty_days", F.zeroifnull(F.datediff(next_week, "week_start") - 7)
    )
    all_weeks = with_gaps.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "empty_days", F.lit(7)))
    )
    return (
        update_where(
            all_weeks,
            F.col("offset") > 0,
            dict.fromkeys(["runs", "failed_runs", "successes"], F.lit(0)),
        )
        .filter(F.col("successes") == 0)
        .select(
            "job_id",
            F.date_add("week_start", "offset").alias("week_start"),
            "runs",
            "failed_runs",
        )
    )


def get_backup_requests(activity: DataFrame, database: str | None = None) -> DataFrame:
    """Return the distinct backup requests with their progress, optionally filtered to one database."""
    in_scope = (
        F.isnotnull("database_name")
        if database is None
        else _equals_ignore_case("database_name", database)
    )
    requests = activity.filter(in_scope & F.lower("command").startswith("backup"))
    return requests.select(
        "request_id", "session_id", "command", "database_name", "progress.*"
    ).distinct()
