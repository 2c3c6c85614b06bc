"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rooftree.concurrency import run_concurrently
from rooftree.session import is_single_process
from rooftree.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a single-process session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rooftree-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(out_dir) if out_dir else f"{get_checkpoint_dir(spark)}/output-{uuid4().hex}"
    )


def checkpoint_reliably(frame: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Truncate lineage like ``checkpoint_reliably``, but by writing Parquet and reading it back.

    Parquet is compact, supports column pruning and gives Spark size statistics. The files are not cleaned up.
    """
    path = f"{get_checkpoint_dir(frame.sparkSession)}/stored-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def staged(frame: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Stage the DataFrame as a temporary Parquet table that is deleted when the context exits.

    Use this for a large result that feeds several writes: each scans only the columns it needs, and Spark has accurate
    size statistics when choosing a join strategy. ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child(
        "staged"
    ) as staging_dir:
        frame.write.options(**options).parquet(staging_dir.path)
        yield spark.read.schema(frame.schema).parquet(staging_dir.path)


@contextmanager
def staged_during(
    frame: DataFrame, other_work: Callable[[], object]
) -> Iterator[DataFrame]:
    """Like ``staged``, but run the independent ``other_work`` concurrently and yield once both have finished."""
    with ExitStack() as stack:
        yield run_concurrently(
            frame.sparkSession, lambda: stack.enter_context(staged(frame)), other_work
        )[0]
