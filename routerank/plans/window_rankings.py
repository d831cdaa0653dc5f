"""Event-time window counts and per-window leaders over ``route_arrivals`` at rest.

Windows are half-open and epoch-aligned in UTC; a row with no eventTs lies in no window. These are
the static answers the streaming jobs converge to when no row is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routerank.operators.counting import windowed_counts
from routerank.operators.ranking import top_n_per_group
from routerank.schemas import COUNT_COLUMN, SOURCE_KEY
from routerank.sources.tables import read_table

_COLUMNS = "sourceAirport, sourceAirportId, windowStart, windowEnd, countRoutes"


def _window_counts_sql(size_us: int, slide_us: int) -> str:
    copies = size_us // slide_us
    return f"""
WITH expanded AS (
  SELECT sourceAirport, sourceAirportId,
         (epoch_us(eventTs) // {slide_us} - k) * {slide_us} AS ws
  FROM route_arrivals, range({copies}) r(k)
  WHERE eventTs IS NOT NULL
)
SELECT sourceAirport, sourceAirportId, make_timestamp(ws) AS windowStart,
       make_timestamp(ws + {size_us}) AS windowEnd, count(*) AS countRoutes
FROM expanded
GROUP BY sourceAirport, sourceAirportId, ws
"""


def _top_per_window_sql(size_us: int, slide_us: int, n: int = 10) -> str:
    return f"""
SELECT {_COLUMNS}
FROM ({_window_counts_sql(size_us, slide_us)})
QUALIFY row_number() OVER (PARTITION BY windowStart
                           ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST,
                                    sourceAirportId ASC NULLS FIRST) <= {n}
"""


_MINUTES_120 = 7_200_000_000
_DAY = 86_400_000_000
_HALF_DAY = 43_200_000_000
_SECONDS_10 = 10_000_000
_SECONDS_5 = 5_000_000

# Rows per source key and 120-minute tumbling window.
TUMBLING_WINDOW_COUNTS_SQL = _window_counts_sql(_MINUTES_120, _MINUTES_120)
# Rows per source key and one-day window sliding every 12 hours.
SLIDING_WINDOW_COUNTS_SQL = _window_counts_sql(_DAY, _HALF_DAY)
# Rows per source key and 10-second window sliding every 5 seconds.
SLIDING_WINDOW_COUNTS_DEFAULT_SIZE_SQL = _window_counts_sql(_SECONDS_10, _SECONDS_5)
# The ten busiest source keys of every one-day window sliding every 12 hours.
TOP_SOURCES_PER_WINDOW_SQL = _top_per_window_sql(_DAY, _HALF_DAY)
# The ten busiest source keys of every 120-minute tumbling window.
TOP_SOURCES_PER_TUMBLING_WINDOW_SQL = _top_per_window_sql(_MINUTES_120, _MINUTES_120)
# The ten busiest source keys of every 10-second window sliding every 5 seconds.
TOP_SOURCES_PER_WINDOW_DEFAULT_SIZE_SQL = _top_per_window_sql(_SECONDS_10, _SECONDS_5)


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_arrivals")


def _counts(spark: SparkSession, tables_dir: str, size: str, slide: str | None) -> DataFrame:
    return windowed_counts(_arrivals(spark, tables_dir), "eventTs", size, slide, SOURCE_KEY, COUNT_COLUMN)


def _leaders(counts: DataFrame, n: int | str) -> DataFrame:
    ranked = top_n_per_group(counts, n, ["windowStart", "windowEnd"], SOURCE_KEY, COUNT_COLUMN)
    return ranked.select(*SOURCE_KEY, "windowStart", "windowEnd", COUNT_COLUMN)


def tumbling_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rows per source key and 120-minute event-time window."""
    return _counts(spark, tables_dir, "120 minutes", None)


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rows per source key and one-day event-time window sliding every 12 hours."""
    return _counts(spark, tables_dir, "1 day", "12 hours")


def sliding_window_counts_default_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route rows per source key in the shipped default windows: 10 seconds, every 5 seconds."""
    return _counts(spark, tables_dir, "10 seconds", "5 seconds")


def top_sources_per_window(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest source keys in each one-day window sliding every 12 hours."""
    return _leaders(_counts(spark, tables_dir, "1 day", "12 hours"), n)


def top_sources_per_tumbling_window(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest source keys in each 120-minute tumbling window."""
    return _leaders(_counts(spark, tables_dir, "120 minutes", None), n)


def top_sources_per_window_default_size(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest source keys in each 10-second window sliding every 5 seconds."""
    return _leaders(_counts(spark, tables_dir, "10 seconds", "5 seconds"), n)
