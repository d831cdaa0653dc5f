"""Standing watch: one alert whenever a source airport has fallen silent for too long.

The clock is the latest event time read so far, so the result depends on the deliveries and not on
when the job runs. An alert names the last event before the silence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routerank.params import duration_seconds
from routerank.schemas import SOURCE_KEY, TIMED_ROUTE_SCHEMA
from routerank.streaming.batch_memory import BatchMemory
from routerank.streaming.runner import ROCKSDB_STATE, start_query, state_conf, with_trigger
from routerank.streaming.sources import route_file_stream
from routerank.workspace import create_folder

LAST_EVENT = "lastEventTs"
ALERT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SOURCE_KEY] + [T.StructField(LAST_EVENT, T.TimestampType())]
)


def silent_sources(last_events: DataFrame, limit: str) -> DataFrame:
    """Keys whose last event lies more than ``limit`` before the latest event of all keys."""
    clock = last_events.agg(F.max(LAST_EVENT).alias("_clock"))
    age = F.unix_micros("_clock") - F.unix_micros(LAST_EVENT)
    silent = last_events.join(F.broadcast(clock), age > int(duration_seconds(limit) * 1_000_000))  # one row
    return silent.select(*SOURCE_KEY, LAST_EVENT)


def new_silences(last_events: DataFrame, earlier: DataFrame, limit: str) -> DataFrame:
    """Silences that the batch before, with the last events ``earlier``, hadn't seen yet."""
    known = silent_sources(earlier, limit).toDF(*[f"_{c}" for c in ALERT_SCHEMA.names])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ALERT_SCHEMA.names])
    return silent_sources(last_events, limit).join(known, same, "left_anti")


def start_silence_watch(
    spark: SparkSession,
    landing_dir: str,
    alerts_dir: str,
    memory_dir: str,
    checkpoint_dir: str,
    *,
    limit: str = "3 days",
    schema: T.StructType = TIMED_ROUTE_SCHEMA,
    max_files_per_trigger: int | None = 1,
    trigger_seconds: int | None = 10,
    state_settings: dict[str, str] | None = ROCKSDB_STATE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the watch; each batch's alerts go to ``alerts_dir/batchId=<id>``, which a retry replaces.

    A key without any event time never alerts. ``memory_dir`` holds the last events that the next
    batch compares with and belongs to the checkpoint, like ``alerts_dir``.
    """
    routes = route_file_stream(spark, landing_dir, schema, max_files_per_trigger).where("eventTs IS NOT NULL")
    last_events = routes.groupBy(*SOURCE_KEY).agg(F.max("eventTs").alias(LAST_EVENT))
    create_folder(spark, alerts_dir)
    memory = BatchMemory(memory_dir)

    def alert(batch: DataFrame, batch_id: int) -> None:
        kept = memory.keep(batch, batch_id)
        alerts = new_silences(kept, memory.earlier(kept, batch_id), limit)
        alerts.write.mode("overwrite").parquet(f"{alerts_dir.rstrip('/')}/batchId={batch_id}")

    writer = last_events.writeStream.outputMode("complete").foreachBatch(alert).option("checkpointLocation", checkpoint_dir)
    return start_query(spark, with_trigger(writer, trigger_seconds), state_conf(state_settings, state_partitions))
