"""Audit trail storage: a Parquet directory partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.joins import find_hot_keys, filter_new_rows
from rooftree.operators.rows import conform_to_schema, min_max_filter
from rooftree.session import get_write_partitions
from rooftree.sources.folders import Folder

DAY_PARTITION_PREFIX = "audit_day="
AUDIT_SCHEMA = (
    "request_id bigint, audit_day date, logged_at timestamp_ntz, session_id bigint, principal_id bigint, "
    "action_name string, securable string, statement_text string"
)

# Each day is distributed across write tasks in buckets of 2 ** 18 consecutive request ids.
ID_BUCKET_BITS = 18

# Commit per task: a job-level commit would also publish files left by a killed run, duplicating the rerun's output.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class AuditFolder:
    """Sink for audited requests, shared by the batch and streaming jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.folder.create()

    def read(self) -> DataFrame:
        """Read the full audit trail. Filtering on ``audit_day`` enables partition pruning."""
        return conform_to_schema(
            self.folder.spark.read.schema(AUDIT_SCHEMA).parquet(self.folder.path),
            AUDIT_SCHEMA,
        )

    def record(self, requests: DataFrame) -> None:
        """Idempotently append requests, skipping those already stored so that a rerun completes an interrupted write.

        Only the day partitions and id range covered by the input are read back. Rows are shuffled once, by day and id
        bucket, which gives a low-volume day one file, spreads a high-volume day across tasks and colocates duplicates.
        """
        # Deduplicate early if there are hot keys, so that a heavily duplicated request does not skew one task.
        new_requests = (
            requests.distinct()
            if find_hot_keys(requests.select("request_id"), ["request_id"])
            else requests
        )
        if existing_partitions := self.folder.names(DAY_PARTITION_PREFIX):
            input_partitions = {
                f"{DAY_PARTITION_PREFIX}{row.audit_day}"
                for row in requests.select("audit_day").distinct().collect()
            }
            paths = [
                f"{self.folder.path}/{partition}"
                for partition in existing_partitions
                if partition in input_partitions
            ]
            existing_ids = self.folder.spark.read.schema("request_id bigint").parquet(
                *paths
            )
            new_requests = filter_new_rows(
                new_requests,
                existing_ids.filter(min_max_filter(requests, "request_id")),
                ["request_id"],
            )
        bucketed = new_requests.withColumn(
            "_run", F.shiftright("request_id", ID_BUCKET_BITS)
        )
        deduplicated = (
            bucketed.repartition(
                get_write_partitions(self.folder.spark), "audit_day", "_run"
            )
            .distinct()
            .drop("_run")
        )
        deduplicated.write.options(**TASK_COMMIT_OPTIONS).partitionBy(
            "audit_day"
        ).parquet(self.folder.path, mode="append")
