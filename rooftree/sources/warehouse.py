"""A directory of Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.concurrency import run_concurrently
from rooftree.operators.rows import conform_to_schema
from rooftree.sources.folders import Folder
from rooftree.sources.schemas import TABLE_SORT_COLUMNS, SCHEMAS
from rooftree.sources.scratch import resolve_output_dir

BATCH_PREFIX = "batch-"

# A table below this size with few files may have too few row groups to keep all cores busy.
SMALL_TABLE_BYTES = 1024**3

# Files averaging more than this size contain more than just a schema, so the emptiness check can skip scanning them.
EMPTY_FILE_BYTES = 2048


class Warehouse:
    """Reads, appends to and overwrites the tables under a root directory. Supports one writer per table at a time.

    An append adds a ``batch-*`` directory to the table and an overwrite adds a ``version-*`` directory, each committed
    atomically. Data files are never modified or deleted, so a DataFrame keeps a consistent view of the table as of the
    time it was read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_output(cls, spark: SparkSession, out_dir: str | None) -> "Warehouse":
        """Return the warehouse at ``out_dir``, or a new one under the checkpoint directory if it is not given."""
        return cls(spark, resolve_output_dir(spark, out_dir))

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._folder(name).exists()

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist."""
        self._folder(name).create()

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        without_batch: str | None = None,
    ) -> DataFrame:
        """Read the current version with ``schema`` or the declared schema, optionally excluding one batch."""
        table_dir = self._current(name)
        df = self._scan(
            [table_dir.path],
            schema or SCHEMAS.get(name),
            nested=not table_dir.is_partitioned(),
        )
        if without_batch and self.has_batch(name, without_batch):
            return df.filter(
                ~F.col("_metadata.file_path").contains(
                    f"/{BATCH_PREFIX}{without_batch}/"
                )
            )
        return df

    def read_spread(self, name: str) -> DataFrame:
        """Like ``read``, but repartition small tables so that expensive per-row work uses every core."""
        return self._spread(name, self.read(name))

    def batches(self, name: str, prefix: str = "") -> list[str]:
        """Return the paths of batches appended since the last overwrite whose IDs start with ``prefix``."""
        table_dir = self._current(name)
        return [
            f"{table_dir.path}/{batch_dir}"
            for batch_dir in table_dir.names(BATCH_PREFIX + prefix)
        ]

    def has_version(self, name: str) -> bool:
        """Return whether an overwrite of the table has been committed."""
        return self._current(name).path != self._folder(name).path

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Return whether a batch with this ID has been appended to the table."""
        return (self._current(name) / f"{BATCH_PREFIX}{batch_id}").exists()

    def read_batches(self, name: str, prefix: str) -> DataFrame:
        """Read the batches whose IDs start with ``prefix``. The table must have a declared schema."""
        return self._scan(self.batches(name, prefix), SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        table_dir = self._current(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if table_dir.is_partitioned():
            return reader.parquet(table_dir.path)
        # The file stream source accepts a single-file table only if its path is a glob pattern.
        parent, _, basename = table_dir.path.rpartition("/")
        return reader.parquet(f"{parent}/{{{basename}}}", recursiveFileLookup=True)

    def stream_spread(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Like ``stream``, but repartition small tables for expensive per-row work; see ``read_spread``."""
        return self._spread(name, self.stream(name, files_per_batch))

    def create_views(self, *names: str) -> None:
        """Register each table as a temporary view of the same name."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def append(
        self, name: str, rows: DataFrame, batch_id: str | None = None
    ) -> DataFrame:
        """Append the rows and return them read back from storage.

        With a ``batch_id``, the append is idempotent. Without one, an empty batch is not committed.
        """
        table_dir = self._current(name)
        if table_dir.is_partitioned():
            raise ValueError(
                f"cannot append to {table_dir.path}, which another tool has partitioned by column"
            )
        return self._publish(
            name,
            rows,
            table_dir / f"{BATCH_PREFIX}{batch_id or uuid4().hex}",
            keep_empty=bool(batch_id),
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the rows and return them read back from storage."""
        return self._publish(name, rows, self._folder(name).next_version())

    @contextmanager
    def splitting_off(
        self, name: str, rows: DataFrame, condition: Column
    ) -> Iterator[DataFrame]:
        """Overwrite the table with the rows matching ``condition`` and yield the rest, using a single write.

        The remaining rows are staged only until the context exits.
        """
        with self._folder(name).temporary_child("_unpublished") as staging_dir:
            rows.withColumn("belongs", condition.eqNullSafe(True)).write.partitionBy(
                "belongs"
            ).parquet(staging_dir.path)
            matched_dir = staging_dir / "belongs=true"
            unmatched_dir = staging_dir / "belongs=false"
            if matched_dir.exists():
                matched_dir.publish_as(self._folder(name).next_version())
            else:
                self.replace(name, self._scan([], rows.schema))
            yield self._scan(
                [unmatched_dir.path] if unmatched_dir.exists() else [], rows.schema
            )

    def copy_absent(self, source: "Warehouse", names: Iterable[str]) -> None:
        """Copy the named tables from ``source``, skipping those that already have data files in this warehouse."""
        missing_tables = [
            name
            for name in names
            if not (self.exists(name) and self.read(name).inputFiles())
        ]
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, name, source.read(name))
                for name in missing_tables
            ),
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}.parquet")

    def _current(self, name: str) -> Folder:
        return self._folder(name).newest_version()

    def _spread(self, name: str, rows: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files, size_bytes = self._current(name).size()
        return (
            rows.repartition(num_cores, rows.columns[0])
            if num_files < num_cores and size_bytes < SMALL_TABLE_BYTES
            else rows
        )

    def _scan(
        self, paths: list[str], schema: StructType | str | None, nested: bool = False
    ) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", nested)
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def _holds_no_rows(self, schema: StructType, path: str) -> bool:
        num_files, size_bytes = Folder(self.spark, path).size()
        return (
            size_bytes < num_files * EMPTY_FILE_BYTES
            and self._scan([f"{path}/part-*"], schema).isEmpty()
        )

    def _publish(
        self, name: str, rows: DataFrame, target_dir: Folder, keep_empty: bool = True
    ) -> DataFrame:
        if name in SCHEMAS:
            rows = conform_to_schema(rows, SCHEMAS[name])
        if name in TABLE_SORT_COLUMNS:
            rows = rows.sortWithinPartitions(*TABLE_SORT_COLUMNS[name])
        if not target_dir.exists():
            with target_dir.publishing(
                None if keep_empty else partial(self._holds_no_rows, rows.schema)
            ) as staging_path:
                rows.write.parquet(staging_path)
        return self._scan([target_dir.path] if target_dir.exists() else [], rows.schema)
