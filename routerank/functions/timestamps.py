"""Arrival stamps for routes that carry no time of their own, and UTC rendering of timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_arrival_stamp() -> Column:
    """One stamp per micro-batch: the batch's processing time, shared by all its rows."""
    return F.current_timestamp()


def row_arrival_stamp() -> Column:
    """The executor's wall clock when the row is read, in milliseconds since the epoch.

    The system clock has no zone, so the stamp does not shift with JVM or session time zones.
    The value is not repeatable: a retried batch stamps its rows again.
    """
    millis = F.expr("reflect('java.lang.System', 'currentTimeMillis')").cast("bigint")
    return F.timestamp_millis(millis)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session time zone."""
    wall = ts.cast("timestamp_ntz")
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall)
    return F.date_format(utc_wall, pattern)


def with_zoned_time(df: DataFrame, time_col: str) -> DataFrame:
    """A watermark needs a zoned timestamp: cast a zone-less one (read as UTC) before it is applied.

    The cast must come before ``withWatermark``; casting inside the window expression would lose
    the watermark.
    """
    if isinstance(df.schema[time_col].dataType, T.TimestampNTZType):
        local_wall = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(time_col))
        return df.withColumn(time_col, local_wall.cast("timestamp"))
    return df
