"""Intake audit: what each micro-batch of a landing-folder stream read.

Runs the same file source as the counting jobs, with the same per-trigger file limit, and records
per batch and file the rows read and, for timed rows, their row-window contributions. Comparing it
with the counting job's updates tells how many contributions the watermark discarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routerank.schemas import ROUTE_SCHEMA
from routerank.streaming.runner import start_query, with_trigger
from routerank.streaming.sources import route_file_stream
from routerank.workspace import create_folder


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("rowsRead", T.LongType()),
        T.StructField("windowContributions", T.LongType()),
    ]
)


def windows_holding(time_col: str, window: str, slide: str | None) -> Column:
    """How many windows hold a time: starts lie at multiples of the slide; 0 for a missing time."""
    epoch = F.timestamp_micros(F.lit(0))
    length, step = (F.unix_micros(epoch + F.expr(f"INTERVAL {size}")) for size in (window, slide or window))
    time = F.unix_micros(F.col(time_col).cast("timestamp"))
    last_start, start_before = (t - F.pmod(t, step) for t in (time, time - length))
    return F.coalesce(((last_start - start_before) / step).cast("bigint"), F.lit(0))


def batch_intake(batch: DataFrame, time_col: str | None, window: str | None, slide: str | None) -> DataFrame:
    """Rows read per file of one batch, and the window contributions of its timed rows."""
    timed = time_col is not None and window is not None
    holding = windows_holding(time_col, window, slide) if timed else F.lit(0)
    return batch.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("rowsRead"), F.sum(holding).cast("bigint").alias("windowContributions")
    )


def start_intake_audit(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    audit_dir: str,
    *,
    schema: T.StructType = ROUTE_SCHEMA,
    time_col: str | None = None,
    window: str | None = None,
    slide: str | None = None,
    max_files_per_trigger: int | None = 1,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start the audit stream; each batch writes ``audit_dir/batchId=<id>`` (Parquet), replaced on retry."""
    create_folder(spark, audit_dir)
    routes = route_file_stream(spark, landing_dir, schema, max_files_per_trigger, with_file_name=True)

    def audit(batch: DataFrame, batch_id: int) -> None:
        stats = batch_intake(batch, time_col, window, slide)
        stats.write.mode("overwrite").parquet(f"{audit_dir.rstrip('/')}/batchId={batch_id}")

    writer = routes.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint_dir)
    return start_query(spark, with_trigger(writer, trigger_seconds))


def late_contributions(audit: DataFrame, kept: DataFrame) -> DataFrame:
    """Per batch, the row-window contributions the watermark discarded and kept.

    ``audit`` is the intake audit (every contribution a batch read); ``kept`` is what the counting
    stream's updates added per batch (see ``kept_contributions``). Both hold one row per batch or
    file, so the join is small.
    """
    totals = audit.groupBy("batchId").agg(F.sum("windowContributions").alias("_total"))
    joined = totals.join(kept, "batchId", "left").fillna(0, subset=["keptContributions"])
    return joined.select(
        "batchId",
        (F.col("_total") - F.col("keptContributions")).cast("bigint").alias("droppedContributions"),
        F.col("keptContributions").cast("bigint").alias("keptContributions"),
    )


def intake_by_file_number(audit: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch, the number of the file it read (from a manifest of file names) and its rows.

    The manifest lists landing files, one row each.
    """
    joined = audit.join(manifest.select("fileName", "fileNo"), "fileName", "left")
    return joined.select("batchId", "fileNo", F.col("rowsRead").cast("bigint").alias("rowsRead"))
