"""Run streaming queries over all available files, tracking progress in a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftree.session import (
    SHUFFLE_PARTITIONS_KEY,
    is_single_process,
    get_write_partitions,
)
from rooftree.sources.warehouse import Warehouse

QUERY_ID_PROPERTY = "sql.streaming.queryId"

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured for stateful streaming.

    On a cluster, weeks of per-house state would exceed the executor heap, so the state store defaults to RocksDB unless
    the session overrides it. A single process keeps state in memory, which is twice as fast, and uses at most one
    partition per core, since even an empty partition writes state files in every batch.
    """
    default_conf = {} if is_single_process(spark) else ROCKSDB_STATE_STORE_CONF
    target_conf = {
        **default_conf,
        **spark.conf.getAll,
        SHUFFLE_PARTITIONS_KEY: str(get_write_partitions(spark)),
    }
    session = spark.newSession()
    for key, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def process_available(
    stream: DataFrame,
    out: Warehouse,
    name: str,
    process: Callable[[DataFrame, str], object],
) -> str:
    """Call ``process`` on each micro-batch of unprocessed files, and return the query ID when done.

    An interrupted batch is replayed after a restart with the same rows and batch ID, so writes keyed on that ID happen
    exactly once. Every batch ID starts with the query ID, which is persisted in the checkpoint.
    """

    def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
        process(
            batch_df,
            f"{batch_df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}-{epoch_id:08d}",
        )

    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{out.root}/checkpoints/{name}"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        # Do not leave the query writing in the background if the caller is interrupted.
        query.stop()
    return query.id


def append_available(stream: DataFrame, out: Warehouse, table: str) -> DataFrame:
    """Append the stream's output to a table exactly once, and return the table."""

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        if out.has_batch(table, batch_id):
            # The batch is already written, but stateful operators commit their state only if it is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            out.append(table, batch_df, batch_id)

    out.create(table)
    process_available(stream, out, table, append_batch)
    return out.read(table, stream.schema)
