"""Counts per key, on tables at rest and on streams.

All counts are plain grouped aggregates, so Spark plans them as a partial aggregate before the
shuffle and a final one after it: a hub airport holding a third of the rows is folded to one row per
task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerank.functions.windows import time_window, window_bounds
from routerank.schemas import COUNT_COLUMN, SOURCE_KEY


def count_by_key(
    df: DataFrame,
    keys: Sequence[str] = SOURCE_KEY,
    count_col: str | None = "destinationAirport",
    name: str = COUNT_COLUMN,
) -> DataFrame:
    """Rows per key. With ``count_col``, only rows where it is not NULL count.

    Every key appears, including NULL keys, and a key whose ``count_col`` is always NULL has 0.
    Repeated rows count each time.
    """
    counted = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(name))


def count_distinct_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Distinct non-NULL values of ``value_col`` per key; a key with none has 0.

    Deduplicating (key, value) first keeps the work per key bounded by its distinct values, not by
    its rows, so a hub key does not land whole on one task.
    """
    pairs = df.select(*keys, value_col).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.col(value_col)).alias(name))


def windowed_counts(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = SOURCE_KEY,
    name: str = COUNT_COLUMN,
) -> DataFrame:
    """Rows per key and event-time window, with the window flattened to start and end.

    Windows are half-open and epoch-aligned; a row with no time lies in no window. Works the same on
    a static table and on a watermarked stream.
    """
    timed = df.where(F.col(time_col).isNotNull())
    counted = timed.groupBy(time_window(time_col, size, slide), *keys).agg(F.count(F.lit(1)).alias(name))
    return counted.select(*keys, *window_bounds(), name)
