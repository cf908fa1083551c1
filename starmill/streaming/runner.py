"""Helpers for starting streaming queries and writing their output to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmill.session import temporary_settings
from starmill.storage.scratch import used_up
from starmill.storage.table import Table

# Late reviews are never dropped, so there are no watermarks and state grows with the number
# of keys. Use RocksDB to keep state on disk instead of the heap, unless the session overrides it.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    stream_df: DataFrame,
    table: Table,
    batch_handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch, or an aggregate's updated rows, to ``batch_handler``, which writes to ``table``.

    The checkpoint is stored in the table's folder. After a restart Spark may replay the last batch
    with the same ID, so ``batch_handler`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with used_up(table.spark):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/stream"
    )
    return writer.foreachBatch(process_batch_with_cleanup)


def upsert_changes(aggregate_df: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert a streaming aggregate's updated rows into ``table``. Replaying a batch is idempotent."""
    table.create_like(aggregate_df)
    return for_each_batch(
        aggregate_df, table, lambda updates_df, _: table.upsert(updates_df)
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's commit metadata records this ``batch_id`` or a later one."""
    return table.notes.get("batch_id", -1) >= batch_id


def start(
    spark: SparkSession, writer: DataStreamWriter, **trigger: object
) -> StreamingQuery:
    """Start the streaming query with a trigger such as ``processingTime="1 minute"``."""
    missing_conf = {
        name: value
        for name, value in STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, missing_conf):
        return writer.trigger(**trigger).start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query last ran, then stop."""
    start(spark, writer, availableNow=True).awaitTermination()
