"""Snapshot job: drain the landing folder once and publish the N busiest sources per window.

Rows are counted per key and tumbling window, either on an event-time column or, for routes with no
time of their own, on one arrival stamp per micro-batch. The counts are sorted by window, then rank
order, and cut at N rows overall, so the earliest windows fill the snapshot first; with one stamp
per batch there is one window and the snapshot is the overall top N. Complete output mode: every
trigger re-publishes the whole ranking, replacing the snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routerank.functions.ordering import rank_order
from routerank.functions.timestamps import batch_arrival_stamp, with_zoned_time
from routerank.operators.counting import windowed_counts
from routerank.params import check_delay, check_top_n, check_window
from routerank.schemas import COUNT_COLUMN, ROUTE_SCHEMA, SOURCE_KEY, WINDOWED_COUNT_SCHEMA
from routerank.sources.csv_files import read_csv_typed, write_csv
from routerank.streaming.runner import ROCKSDB_STATE, start_query, state_conf, with_trigger
from routerank.streaming.sources import route_file_stream
from routerank.workspace import create_folder

ARRIVAL_STAMP = "readTsUtc"


def snapshot_ranking(
    routes: DataFrame,
    n: int | str = 10,
    time_col: str | None = None,
    window: str = "120 minutes",
    watermark: str = "10 minutes",
) -> DataFrame:
    """Windowed counts of every row per source key, ordered by window then rank, first N rows."""
    n = check_top_n(n)
    if time_col is None:
        routes = routes.withColumn(ARRIVAL_STAMP, batch_arrival_stamp())
        time_col = ARRIVAL_STAMP
    routes = with_zoned_time(routes, time_col)
    counted = windowed_counts(routes.withWatermark(time_col, watermark), time_col, window)
    return counted.orderBy(F.col("windowStart").asc(), *rank_order(COUNT_COLUMN, SOURCE_KEY)).limit(n)


def start_snapshot_job(
    spark: SparkSession,
    landing_dir: str,
    snapshot_dir: str,
    checkpoint_dir: str,
    *,
    n: int | str = 10,
    time_col: str | None = None,
    schema: T.StructType = ROUTE_SCHEMA,
    window: str = "120 minutes",
    watermark: str = "10 minutes",
    max_files_per_trigger: int | None = None,
    trigger_seconds: int | None = None,
    state_settings: dict[str, str] | None = ROCKSDB_STATE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the snapshot stream; by default it takes every present file in one batch and stops.

    Each batch overwrites ``snapshot_dir`` with one headed CSV file. The checkpoint keeps the
    counts, so a later run over the same checkpoint reads only new files and publishes a snapshot
    of everything read so far. ``state_settings`` choose the state store (RocksDB by default; None
    keeps the session's); ``state_partitions`` sets the number of state partitions a new checkpoint
    starts with (None: the session's ``spark.sql.shuffle.partitions``).
    """
    n = check_top_n(n)
    check_window(window)
    check_delay(watermark)
    routes = route_file_stream(spark, landing_dir, schema, max_files_per_trigger)
    ranking = snapshot_ranking(routes, n, time_col, window, watermark)
    create_folder(spark, snapshot_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_csv(batch, snapshot_dir, mode="overwrite", single_file=True)

    writer = (
        ranking.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(spark, with_trigger(writer, trigger_seconds), state_conf(state_settings, state_partitions))


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The published snapshot; empty when no batch has published one yet.

    A missing folder is an error: the job creates it when it starts.
    """
    return read_csv_typed(spark, snapshot_dir, WINDOWED_COUNT_SCHEMA)
