"""SparkSession setup with defaults tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
PYTHON_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A Python worker needs several times its Arrow batch size in memory, and Spark's default limit is 64 MB.
SMALL_BATCH_BYTES = 2 * 1024**2

DEFAULT_SETTINGS = {
    "spark.app.name": "rooftree",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load overflows the default codegen cache, so a streaming query would recompile classes every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one set by spark-submit is used."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(
        conf=conf.setMaster(master) if master else conf
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless already configured. Rows are never split.

    The setting is not restored, because Spark reads it only when a DataFrame is executed.
    """
    if spark.conf.get(PYTHON_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(PYTHON_BATCH_BYTES_KEY, SMALL_BATCH_BYTES)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_write_partitions(spark: SparkSession) -> int:
    """Return the partition count for file writes: the shuffle partition count, capped at one per core in local mode."""
    partitions = get_shuffle_partitions(spark)
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_single_process(spark)
        else partitions
    )
