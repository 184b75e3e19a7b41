"""Run streaming queries with checkpointing so that they resume after a restart."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from tillwright.sources.warehouse import Warehouse

# RocksDB keeps unbounded state on disk, and changelog checkpointing persists only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    If ``every`` is a processing-time interval, such as "1 minute", the query runs until stopped. If it is
    unset, the query processes the available data and terminates (``availableNow``).
    """

    every: str | None = None
    files_per_batch: int = 10_000


def run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger: TriggerConfig,
    large_state: bool = False,
) -> None:
    """Run a streaming query until it terminates, storing its checkpoint in the warehouse alongside its output table.

    ``large_state`` uses RocksDB to keep state off the executor heap. Existing session settings take precedence.
    """
    conf = warehouse.spark.conf
    writer = writer.option("checkpointLocation", warehouse.folder(f"_streams/{name}"))
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    unset_keys = [
        key
        for key in _ROCKSDB_STATE_SETTINGS
        if large_state and conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        query = writer.start()
    finally:
        # The query copies the session config at startup, so it is safe to restore it now.
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
