"""Activity of source airports over time: bursts of records, and destinations over ranges of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routerank.functions.windows import time_window, utc_day
from routerank.params import duration_seconds
from routerank.schemas import COUNT_COLUMN, SOURCE_KEY
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

# Records of a source key belong together while each comes at most 120 minutes after the one before.
SOURCE_AIRPORT_BURSTS_SQL = """
WITH gaps AS (
  SELECT *, eventTs - lag(eventTs) OVER k > INTERVAL 120 MINUTES AS starts FROM route_arrivals
  WHERE eventTs IS NOT NULL
  WINDOW k AS (PARTITION BY sourceAirport, sourceAirportId ORDER BY eventTs)
), bursts AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY sourceAirport, sourceAirportId
    ORDER BY eventTs RANGE UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT sourceAirport, sourceAirportId, min(eventTs) AS burstStart, max(eventTs) AS burstEnd, count(*) AS countRoutes
FROM bursts GROUP BY sourceAirport, sourceAirportId, burst
"""

# Exact number of different destinations in the seven days that end with each day of a source key.
DESTINATIONS_OVER_DAYS_SQL = """
WITH days AS (
  SELECT DISTINCT sourceAirport, sourceAirportId, eventTs::DATE AS day, destinationAirport
  FROM route_arrivals WHERE eventTs IS NOT NULL
)
SELECT a.sourceAirport, a.sourceAirportId, a.day AS lastDay,
       count(DISTINCT b.destinationAirport)::DOUBLE AS distinctDestinations
FROM (SELECT DISTINCT sourceAirport, sourceAirportId, day FROM days) a
JOIN days b ON b.sourceAirport IS NOT DISTINCT FROM a.sourceAirport
  AND b.sourceAirportId IS NOT DISTINCT FROM a.sourceAirportId AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY ALL
"""

# Sketches of 2^12 registers: 4 KB at most, and a standard error of 1.6%.
SKETCH_BITS = 12


def bursts(arrivals: DataFrame, gap: str = "120 minutes") -> DataFrame:
    """``burstStart, burstEnd, countRoutes`` of each source key's bursts of records.

    A burst ends where nothing follows for longer than ``gap``. Records inside one fixed window of
    that length always belong together, so they are folded to one row before the shuffle. What a
    task then orders per key follows the length of time covered, not the number of records.
    """
    folded = (
        arrivals.where("eventTs IS NOT NULL")
        .groupBy(*SOURCE_KEY, time_window("eventTs", gap).alias("_window"))
        .agg(F.min("eventTs").alias("_first"), F.max("eventTs").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    )
    by_time = Window.partitionBy(*SOURCE_KEY).orderBy("_first")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_time))
    starts = F.coalesce(silence > int(duration_seconds(gap) * 1_000_000), F.lit(True)).cast("int")
    numbered = folded.withColumn("_starts", starts).withColumn("_burst", F.sum("_starts").over(by_time))
    return (
        numbered.groupBy(*SOURCE_KEY, "_burst")
        .agg(
            F.min("_first").alias("burstStart"),
            F.max("_last").alias("burstEnd"),
            F.sum("_rows").alias(COUNT_COLUMN),
        )
        .drop("_burst")
    )


def daily_destination_sketches(arrivals: DataFrame) -> DataFrame:
    """``day, destinations`` per source key: a sketch of bounded size of the day's destinations."""
    return (
        arrivals.where("eventTs IS NOT NULL")
        .groupBy(*SOURCE_KEY, utc_day("eventTs").alias("day"))
        .agg(F.hll_sketch_agg("destinationAirport", SKETCH_BITS).alias("destinations"))
    )


def destinations_in_range(sketches: DataFrame, days: int) -> DataFrame:
    """Estimated different destinations in the ``days`` days that end with each ``lastDay``."""
    if isinstance(days, bool) or not isinstance(days, int) or days < 1:
        raise ValueError(f"days must be a whole number of at least 1, got {days!r}")
    range_ = Window.partitionBy(*SOURCE_KEY).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = F.hll_union_agg("destinations").over(range_)
    return sketches.select(
        *SOURCE_KEY, F.col("day").alias("lastDay"),
        F.hll_sketch_estimate(merged).cast("double").alias("distinctDestinations"),
    )


def source_airport_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each source airport's routes were recorded in close succession."""
    return bursts(read_table(spark, tables_dir, "route_arrivals"))


def destinations_over_days(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Destinations per source airport over any seven days, from daily sketches written once."""
    path = f"{run_dir or new_run_dir(spark, 'destination-sketches')}/sketches"
    sketches = daily_destination_sketches(read_table(spark, tables_dir, "route_arrivals"))
    sketches.write.mode("overwrite").parquet(path)
    return destinations_in_range(spark.read.schema(sketches.schema).parquet(path), 7)
