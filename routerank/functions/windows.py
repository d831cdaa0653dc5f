"""Event-time windows and their flattening into plain start and end columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routerank.params import check_window


def time_window(time_col: str, size: str, slide: str | None = None) -> Column:
    """Half-open, epoch-aligned windows; with a slide each row falls in ``ceil(size/slide)`` windows."""
    check_window(size, slide)
    if slide is None or slide == size:
        return F.window(F.col(time_col), size).alias("window")
    return F.window(F.col(time_col), size, slide).alias("window")


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``windowStart`` and ``windowEnd`` timestamps."""
    return [
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
    ]


def utc_day(time_col: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col)) / 86400).cast("int"))
