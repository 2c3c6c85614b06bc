"""Full and differential table snapshots, tracked in a manifest."""

import json
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rooftree.concurrency import run_concurrently
from rooftree.functions.times import utc_now
from rooftree.operators.differences import apply_differences, compute_differences
from rooftree.operators.rows import keep_last, create_literal_df, union_all
from rooftree.sources.warehouse import Warehouse

FULL, DIFFERENTIAL = "full", "differential"

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "name string, kind string, started_at timestamp_ntz, finished_at timestamp_ntz, location string, "
    "base_location string, tables string, contents array<struct<table_name: string, inserts: bigint, deletes: bigint>>"
)


class Snapshot(NamedTuple):
    """A manifest entry. Locations are relative to the store root, and ``tables`` holds each table's schema as JSON.

    ``contents`` holds insert and delete counts per table, including zeros. A full snapshot counts all rows as inserts.
    """

    name: str
    kind: str
    started_at: datetime
    finished_at: datetime
    location: str
    base_location: str | None
    tables: str
    contents: list[Row]


class NoFullSnapshotError(LookupError):
    """Raised when there is no completed full snapshot to diff against or restore from."""


class SnapshotStore:
    """Creates, lists and restores snapshots under a root directory.

    A snapshot is added to the manifest only after all its tables are written, so every listed snapshot is complete.
    Reusing a name supersedes the earlier snapshot in the listing. Its files are retained because differential
    snapshots may depend on them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        self.warehouse.create(MANIFEST)

    def listing(self) -> DataFrame:
        """Return the latest completed snapshot for each name."""
        return keep_last(self._manifest(), ["name"], ["finished_at"])

    def take_full(
        self, name: str, tables: Mapping[str, DataFrame], as_of: datetime | None = None
    ) -> Snapshot:
        """Write a full snapshot of the tables. ``as_of`` overrides the recorded finish time."""
        return self._write(name, FULL, tables, None, as_of)

    def take_differential(
        self, name: str, tables: Mapping[str, DataFrame], as_of: datetime | None = None
    ) -> Snapshot:
        """Write all changes since the latest full snapshot, which must contain the same tables."""
        full_snapshot = self._newest_full()
        base_tables = self.read(full_snapshot)
        if set(tables) != set(base_tables):
            raise ValueError(
                f"the full copy holds {sorted(base_tables)}, not {sorted(tables)}"
            )
        diffs = {
            table: compute_differences(base_tables[table], df)
            for table, df in tables.items()
        }
        return self._write(name, DIFFERENTIAL, diffs, full_snapshot.location, as_of)

    def read(self, snapshot: Snapshot) -> dict[str, DataFrame]:
        """Return a DataFrame per table: all rows for a full snapshot, or the changes for a differential."""
        snapshot_dir = f"{self.warehouse.root}/{snapshot.location}"
        schemas = StructType.fromJson(json.loads(snapshot.tables))
        return {
            table.name: self.spark.read.schema(table.dataType).parquet(
                f"{snapshot_dir}/{table.name}"
            )
            for table in schemas
        }

    def restore(self) -> dict[str, DataFrame]:
        """Restore the tables from the latest full snapshot, applying only its latest differential, if any."""
        full_snapshot = self._newest_full()
        base_tables = self.read(full_snapshot)
        differential = self._newest(F.col("base_location") == full_snapshot.location)
        if differential is None:
            return base_tables
        return {
            table: apply_differences(base_tables[table], diff_df)
            for table, diff_df in self.read(differential).items()
        }

    def restore_verified(
        self, expected: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Run ``restore`` and raise ``ValueError`` unless every table matches ``expected`` row for row."""
        restored = self.restore()
        verify_restore(restored, expected)
        return restored

    def _manifest(self) -> DataFrame:
        return self.warehouse.read(MANIFEST, MANIFEST_SCHEMA)

    def _newest(self, condition: Column) -> Snapshot | None:
        entry = (
            self._manifest().filter(condition).orderBy(F.desc("finished_at")).first()
        )
        return entry and Snapshot(*entry)

    def _newest_full(self) -> Snapshot:
        full_snapshot = self._newest(F.col("kind") == FULL)
        if full_snapshot is None:
            raise NoFullSnapshotError(f"no complete full copy in {self.warehouse.root}")
        return full_snapshot

    def _write(
        self,
        name: str,
        kind: str,
        tables: Mapping[str, DataFrame],
        base_location: str | None,
        as_of: datetime | None,
    ) -> Snapshot:
        write_start = utc_now()
        location = f"{name}/{uuid4().hex}"
        snapshot_dir = f"{self.warehouse.root}/{location}"
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, f"{snapshot_dir}/{table}")
                for table, df in tables.items()
            ),
        )
        schemas = StructType(
            [StructField(table, df.schema) for table, df in tables.items()]
        )
        uncommitted = Snapshot(
            name,
            kind,
            write_start,
            write_start,
            location,
            base_location,
            schemas.json(),
            [],
        )
        change_counts = _count_changes(self.read(uncommitted), kind)
        write_end = utc_now()
        finished_at = as_of or write_end
        started_at = finished_at - (write_end - write_start)
        snapshot = uncommitted._replace(
            started_at=started_at, finished_at=finished_at, contents=change_counts
        )
        self.warehouse.append(
            MANIFEST, create_literal_df(self.spark, [snapshot], MANIFEST_SCHEMA)
        )
        return snapshot


def _count_changes(tables: Mapping[str, DataFrame], kind: str) -> list[Row]:
    change_exprs = (
        ("'insert' AS change_kind", "1 AS copies")
        if kind == FULL
        else ("change_kind", "copies")
    )
    changes_df = union_all(
        df.selectExpr(*change_exprs).withColumn("table", F.lit(table))
        for table, df in tables.items()
    )
    counts = {
        row[:2]: row[2]
        for row in changes_df.groupBy("table", "change_kind").sum("copies").collect()
    }
    return [
        Row(
            table_name=table,
            inserts=counts.get((table, "insert"), 0),
            deletes=counts.get((table, "delete"), 0),
        )
        for table in tables
    ]


def verify_restore(
    restored: Mapping[str, DataFrame], expected: Mapping[str, DataFrame]
) -> None:
    """Raise ``ValueError`` unless every restored table matches the expected one row for row."""
    diffs = {
        table: compute_differences(restored[table], df)
        for table, df in expected.items()
    }
    mismatch_dfs = (
        df.select(F.lit(table).alias("table")) for table, df in diffs.items()
    )
    if mismatched_tables := sorted(
        row.table for row in union_all(mismatch_dfs).distinct().collect()
    ):
        raise ValueError(
            f"what was restored of {', '.join(mismatched_tables)} differs from what was expected"
        )
