"""Starting streaming queries with the settings every route stream shares."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

# Keep aggregation state in RocksDB (off the JVM heap, incremental checkpoints), which holds
# state far larger than executor memory. A query keeps the store it was first started with.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def state_conf(state_settings: dict[str, str] | None, state_partitions: int | None) -> dict[str, str]:
    """Session settings a stateful query starts with: its state store and its state partitions.

    The number of state partitions is fixed by the first run and kept in the checkpoint; size it
    to the state, not to one batch.
    """
    settings = dict(state_settings or {})
    if state_partitions is not None:
        if isinstance(state_partitions, bool) or not isinstance(state_partitions, int) or state_partitions < 1:
            raise ValueError(f"state_partitions must be a whole number of at least 1, got {state_partitions!r}")
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings


def with_trigger(writer: DataStreamWriter, trigger_seconds: int | None) -> DataStreamWriter:
    """A periodic trigger every ``trigger_seconds``, or, with None, drain what is present and stop."""
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    if isinstance(trigger_seconds, bool) or trigger_seconds <= 0:
        raise ValueError(f"trigger_seconds must be positive, got {trigger_seconds!r}")
    return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")


def start_query(
    spark: SparkSession, writer: DataStreamWriter, state_settings: dict[str, str] | None = None
) -> StreamingQuery:
    """Start a query that runs micro-batches only when new files arrive.

    Without empty batches, batch ids count the files read, so with one file per trigger batch b
    reads file b, and a restart resumes with the next file's id. ``state_settings`` choose the
    state store. Settings are captured when the query starts; the session keeps its own values.
    """
    settings = {_NO_DATA_BATCHES: "false", **(state_settings or {})}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
