"""For every recorded route, the latest earlier record of the way back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routerank.sources.tables import read_table

# The latest strictly earlier record of the reverse route; of several airlines, the first by code point.
RETURN_ROUTE_WHEN_RECORDED_SQL = """
WITH back AS (
  SELECT sourceAirport AS s, destinationAirport AS d, eventTs AS returnTs, min(airline) AS returnAirline
  FROM route_arrivals
  WHERE sourceAirport IS NOT NULL AND destinationAirport IS NOT NULL AND eventTs IS NOT NULL
  GROUP BY ALL
)
SELECT r.airline, r.sourceAirport, r.destinationAirport, r.eventTs, b.returnAirline, b.returnTs
FROM route_arrivals r
ASOF LEFT JOIN back b ON b.s = r.destinationAirport AND b.d = r.sourceAirport AND b.returnTs < r.eventTs
"""

_LEG = ["sourceAirport", "destinationAirport"]


def with_return_route(arrivals: DataFrame) -> DataFrame:
    """Add ``returnAirline`` and ``returnTs`` to every row with ``airline, eventTs`` and two airports.

    Each row looks for its latest earlier return inside its own day. Where that day has none, it takes
    the last return of the days before. So no task holds more than a day of one route, however busy
    the route is, and what is carried from day to day is one row per route and day.
    """
    day = F.to_date("eventTs").alias("_day")
    rows = arrivals.select("airline", *_LEG, "eventTs", day)
    source, destination = (F.col(c) for c in _LEG)
    returns = (
        rows.dropna(subset=[*_LEG, "eventTs"])
        .groupBy(destination.alias("sourceAirport"), source.alias("destinationAirport"), "eventTs", "_day")
        .agg(F.min("airline").alias("returnAirline"))
        .withColumn("_return", F.struct(F.col("eventTs").alias("returnTs"), "returnAirline"))
    )
    last_return = returns.groupBy(*_LEG, "_day").agg(F.max("_return").alias("_last"))
    asked = rows.select(*_LEG, "_day").distinct().dropna()
    before = Window.partitionBy(*_LEG).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = asked.join(last_return, [*_LEG, "_day"], "full").select(
        *_LEG, "_day", F.last("_last", ignorenulls=True).over(before).alias("_carried")
    )
    none = F.lit(None)
    both = rows.withColumns({"_return": none.cast(returns.schema["_return"].dataType), "_asks": F.lit(1)}).unionByName(
        returns.select(*_LEG, "eventTs", "_day", "_return", F.lit(0).alias("_asks"), none.cast("string").alias("airline"))
    )
    # At equal times the asking rows come first: an equal time is not earlier.
    same_day = Window.partitionBy(*_LEG, "_day").orderBy("eventTs", F.desc("_asks"))
    earlier = F.last("_return", ignorenulls=True).over(same_day.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_earlier", earlier).where("_asks = 1").join(carried, [*_LEG, "_day"], "left")
    best = F.coalesce("_earlier", "_carried")
    return found.select("airline", *_LEG, "eventTs", best["returnAirline"].alias("returnAirline"), best["returnTs"].alias("returnTs"))


def return_route_when_recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The way back that was known when each route was recorded."""
    return with_return_route(read_table(spark, tables_dir, "route_arrivals"))
