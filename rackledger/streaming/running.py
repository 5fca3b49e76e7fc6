"""Helpers for running streaming queries against a target directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rackledger.scratch import scratch_scope
from rackledger.session import configured
from rackledger.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. Without ``poll_seconds``, a job processes all available data and stops."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


CATCH_UP = TriggerConfig()

# Use RocksDB because state may exceed memory, and changelog checkpointing so each batch writes only its state changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger: TriggerConfig,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query, resuming from the checkpoint for ``name``, which is stored alongside its tables.

    Aggregating streams pass ``state_partitions`` (0 for one per core) and run in update mode, emitting the groups
    affected by each batch. Spark permanently fixes the state partition count on the first run.
    """
    spark, settings = warehouse.spark, {}
    if state_partitions is not None:
        num_partitions = str(state_partitions or spark.sparkContext.defaultParallelism)
        writer = writer.outputMode("update")
        settings = {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": num_partitions,
        }
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    with configured(spark, settings):
        query = writer.option(
            "checkpointLocation", (warehouse.root / "streams" / name).path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each batch.

    The callback must be idempotent, as a batch may be replayed after a restart.
    """
    return for_each_numbered_batch(stream, lambda batch, batch_id: process_batch(batch))


def for_each_numbered_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but also pass the batch ID.

    Scratch data is cleaned up after each batch, as a stream may run indefinitely.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_in_scratch_scope)
