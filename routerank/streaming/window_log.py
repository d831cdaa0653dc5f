"""Sliding-window log job: per micro-batch and window, the leading sources among those it changed.

Rows are counted per source key and (sliding or tumbling) window on an event-time column, or, for
routes with no time of their own, on each row's wall-clock read time. In update output mode each
micro-batch hands over only the (window, key) groups it added to, with their running totals; the
batch ranks those per window and keeps N. A leader that received nothing in a batch is absent from
that batch's list, so the log is a record of changes; :func:`compact_window_log` recovers the true
per-window top N from it once the stream has ended.

Every batch writes to folders named ``batchId=<id>`` and replaces them if the batch is retried, so a
restart from the checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routerank.functions.log_lines import window_log_line
from routerank.functions.timestamps import row_arrival_stamp, with_zoned_time
from routerank.operators.counting import windowed_counts
from routerank.operators.ranking import top_n_per_group
from routerank.params import check_delay, check_top_n, check_window
from routerank.schemas import COUNT_COLUMN, ROUTE_SCHEMA, SOURCE_KEY, WINDOW_LOG_FIELDS
from routerank.streaming.runner import ROCKSDB_STATE, start_query, state_conf, with_trigger
from routerank.streaming.sources import route_file_stream
from routerank.workspace import create_folder

ROW_STAMP = "nowTs"
WINDOW_COLUMNS = ("windowStart", "windowEnd")


@dataclass(frozen=True)
class WindowLogOutputs:
    """Where each micro-batch writes.

    ``log_dir``: the ranked rows (Parquet). ``lines_dir``: the same rows as log text lines.
    ``changes_dir``: every group the batch emitted, unranked (Parquet). These three get one
    ``batchId=<id>`` sub-folder per batch. ``snapshot_dir``: every group the batch emitted, written
    over the previous batch's (Parquet); in complete mode it always holds the whole result.
    """

    log_dir: str | None = None
    lines_dir: str | None = None
    changes_dir: str | None = None
    snapshot_dir: str | None = None

    def count(self) -> int:
        return sum(d is not None for d in (self.log_dir, self.lines_dir, self.changes_dir, self.snapshot_dir))


def window_counts_stream(
    routes: DataFrame,
    time_col: str | None,
    window: str,
    slide: str | None,
    watermark: str | None,
) -> DataFrame:
    """Running counts per source key and window, with late rows held back by the watermark."""
    if time_col is None:
        routes = routes.withColumn(ROW_STAMP, row_arrival_stamp())
        time_col = ROW_STAMP
    routes = with_zoned_time(routes, time_col)
    if watermark is not None:
        routes = routes.withWatermark(time_col, watermark)
    return windowed_counts(routes, time_col, window, slide)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batchId={batch_id}"


def write_window_batch(batch: DataFrame, batch_id: int, n: int, outputs: WindowLogOutputs) -> None:
    """Rank one micro-batch's groups per window and write every requested output for it."""
    cached = outputs.count() > 1
    if cached:
        batch.persist()
    try:
        ranked = top_n_per_group(batch, n, WINDOW_COLUMNS, SOURCE_KEY, COUNT_COLUMN)
        if outputs.log_dir:
            ranked.select(*WINDOW_LOG_FIELDS).write.mode("overwrite").parquet(
                _batch_folder(outputs.log_dir, batch_id)
            )
        if outputs.lines_dir:
            ranked.select(window_log_line()).distinct().write.mode("overwrite").text(
                _batch_folder(outputs.lines_dir, batch_id)
            )
        if outputs.changes_dir:
            batch.write.mode("overwrite").parquet(_batch_folder(outputs.changes_dir, batch_id))
        if outputs.snapshot_dir:
            batch.write.mode("overwrite").parquet(outputs.snapshot_dir)
    finally:
        if cached:
            batch.unpersist()


def start_window_log_job(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    outputs: WindowLogOutputs,
    *,
    n: int | str = 10,
    time_col: str | None = None,
    schema: T.StructType = ROUTE_SCHEMA,
    window: str = "10 seconds",
    slide: str | None = "5 seconds",
    watermark: str | None = "15 seconds",
    output_mode: str = "update",
    max_files_per_trigger: int | None = 1,
    trigger_seconds: int | None = 10,
    state_settings: dict[str, str] | None = ROCKSDB_STATE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the windowed counting stream and its per-batch ranking.

    The defaults are the shipped job: 10 s windows every 5 s on each row's read time, a 15 s
    watermark, update output, one new file per 10 s trigger, running until stopped. Give
    ``trigger_seconds=None`` to drain the present files and stop; ``output_mode="complete"``
    re-emits every group each batch, so each batch's ranking is the true top N so far.
    ``state_settings`` choose the state store (RocksDB by default; None keeps the session's);
    ``state_partitions`` sets the number of state partitions a new checkpoint starts with (None:
    the session's ``spark.sql.shuffle.partitions``).
    """
    n = check_top_n(n)
    check_window(window, slide)
    if watermark is not None:
        check_delay(watermark)
    if output_mode not in ("update", "complete"):
        raise ValueError(f"output_mode must be 'update' or 'complete', got {output_mode!r}")
    if outputs.count() == 0:
        raise ValueError("name at least one output folder")
    routes = route_file_stream(spark, landing_dir, schema, max_files_per_trigger)
    counts = window_counts_stream(routes, time_col, window, slide, watermark)
    for folder in filter(None, astuple(outputs)):
        create_folder(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_window_batch(batch, batch_id, n, outputs)

    writer = (
        counts.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(spark, with_trigger(writer, trigger_seconds), state_conf(state_settings, state_partitions))


LOG_SCHEMA = T.StructType(
    [
        T.StructField("windowStart", T.TimestampType()),
        T.StructField("windowEnd", T.TimestampType()),
        T.StructField("sourceAirportId", T.StringType()),
        T.StructField("sourceAirport", T.StringType()),
        T.StructField(COUNT_COLUMN, T.LongType()),
    ]
)


def read_batch_folders(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All ``batchId=<id>`` Parquet folders under ``root`` as one table with a ``batchId`` column.

    With ``schema``, a stream that ran no batch reads as an empty table. A missing folder is an
    error: jobs create theirs when they start.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batchId", T.LongType())]))
    return reader.parquet(root).withColumn("batchId", F.col("batchId").cast("bigint"))


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``batchId=<id>`` text folders under ``root``: one row per batch and line.

    A stream that ran no batch reads as an empty table; a missing folder is an error.
    """
    lines = spark.read.text(root).withColumnRenamed("value", "line")
    batch_id = F.col("batchId") if "batchId" in lines.columns else F.lit(None)
    return lines.select(batch_id.cast("bigint").alias("batchId"), "line")


def compact_window_log(log: DataFrame, n: int | str = 10) -> DataFrame:
    """The true top N per window, from a log of running totals.

    Counts only grow, so a key in a window's final top N was also in the top N of the batch that
    last changed it, with its final total: the largest count the log shows per (window, key),
    ranked again, is exact.
    """
    best = log.groupBy(*WINDOW_COLUMNS, *SOURCE_KEY).agg(F.max(COUNT_COLUMN).alias(COUNT_COLUMN))
    ranked = top_n_per_group(best, n, WINDOW_COLUMNS, SOURCE_KEY, COUNT_COLUMN)
    return ranked.select(*SOURCE_KEY, *WINDOW_COLUMNS, COUNT_COLUMN)


def final_window_counts(changes: DataFrame) -> DataFrame:
    """Each (window, key)'s last running total: its count after the watermark's discards."""
    return changes.groupBy(*SOURCE_KEY, *WINDOW_COLUMNS).agg(F.max(COUNT_COLUMN).alias(COUNT_COLUMN))


def kept_contributions(changes: DataFrame) -> DataFrame:
    """Per batch, how many row-window contributions its updates added to the running totals."""
    history = Window.partitionBy(*WINDOW_COLUMNS, *SOURCE_KEY).orderBy("batchId")
    added = F.col(COUNT_COLUMN) - F.coalesce(F.lag(COUNT_COLUMN).over(history), F.lit(0))
    return (
        changes.withColumn("_added", added)
        .groupBy("batchId")
        .agg(F.sum("_added").cast("bigint").alias("keptContributions"))
    )


def late_corrections(full: DataFrame, streamed: DataFrame) -> DataFrame:
    """Window counts that late rows left too low: ``streamedCount`` against ``fullCount``.

    ``full`` counts the table at rest and ``streamed`` holds the stream's final counts, 0 where it
    has none.
    """
    keys = [*SOURCE_KEY, *WINDOW_COLUMNS]
    none = F.lit(0).cast("bigint")
    both = streamed.select(*keys, F.col(COUNT_COLUMN).alias("streamed"), none.alias("full")).union(
        full.select(*keys, none, COUNT_COLUMN)
    )
    counts = both.groupBy(*keys).agg(F.sum("streamed").alias("streamedCount"), F.sum("full").alias("fullCount"))
    return counts.where("streamedCount != fullCount")
