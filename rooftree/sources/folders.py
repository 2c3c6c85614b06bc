"""Directory operations on any Hadoop-compatible file system, including versioning and atomic publishing."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

VERSION_PREFIX = "version-"


class Folder:
    """A file system path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at the path, failing if it already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def size(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under the path."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        return sorted(
            status.getPath().getName() for status in self._children(f"{prefix}*")
        )

    def is_partitioned(self) -> bool:
        """Return whether the directory has Hive-style ``column=value`` partitions."""
        return len(self._children("*=*")) > 0

    def newest_version(self) -> "Folder":
        """Return the latest version subdirectory, or this directory if it is unversioned."""
        versions = self.names(VERSION_PREFIX)
        return self / versions[-1] if versions else self

    def next_version(self) -> "Folder":
        """Return the path of the next version subdirectory."""
        latest_version = max(
            (
                int(name.removeprefix(VERSION_PREFIX))
                for name in self.names(VERSION_PREFIX)
            ),
            default=0,
        )
        return self / f"{VERSION_PREFIX}{latest_version + 1:08d}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named temporary child path, which is deleted on exit."""
        child = self / f"{prefix}-{uuid4().hex}"
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    @contextmanager
    def publishing(
        self, discard_if: Callable[[str], bool] | None = None
    ) -> Iterator[str]:
        """Yield a hidden staging path to write to, and rename it to this path if the block succeeds.

        Publishing is atomic on file systems with atomic directory renames, and never overwrites existing output.
        If ``discard_if`` returns true for the staging path, the output is discarded instead.
        """
        parent = Folder(self.spark, self._hadoop_path.getParent().toString())
        with parent.temporary_child("_unpublished") as staging_dir:
            yield staging_dir.path
            if not (discard_if and discard_if(staging_dir.path)):
                staging_dir.publish_as(self)

    def publish_as(self, target: "Folder") -> None:
        """Rename this staging path to ``target``, which must be on the same file system and must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"could not publish {target.path}; is another writer at work?"
            )

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _children(self, pattern: str) -> Sequence:
        return self._file_system.globStatus((self / pattern)._hadoop_path) or ()
