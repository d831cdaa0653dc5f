"""Routes and destinations by airline and source airport, with totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.operators.layout import spread_by_keys
from routerank.schemas import COUNT_COLUMN, SOURCE_KEY
from routerank.sources.tables import read_table

# One row per airline and source, per airline, per source, and for all routes.
ROUTE_REPORT_SQL = """
SELECT CASE GROUPING(airline) * 2 + GROUPING(sourceAirport)
         WHEN 0 THEN 'airline_source' WHEN 1 THEN 'airline' WHEN 2 THEN 'source' ELSE 'all' END AS level,
       airline, sourceAirport, sourceAirportId, count(*) AS countRoutes,
       count(DISTINCT destinationAirport) AS distinctDestinations
FROM flight_routes
GROUP BY GROUPING SETS ((airline, sourceAirport, sourceAirportId), (airline), (sourceAirport, sourceAirportId), ())
"""

LEVELS = {"airline_source": ("airline", *SOURCE_KEY), "airline": ("airline",), "source": SOURCE_KEY, "all": ()}


def report_by_level(routes: DataFrame) -> DataFrame:
    """``countRoutes`` and ``distinctDestinations`` of every group at each level; see ``LEVELS``.

    Routes are counted per group and destination first, for all levels in one pass. The total of all
    routes is then a sum over destinations, and no task has to collect one group's destinations.
    """
    destination = "destinationAirport"
    names = ("airline", *SOURCE_KEY, destination)
    keys = [F.col(c) for c in names]
    # Every row returns once for each level, so a task takes fewer.
    counted = spread_by_keys(routes.select(*names), names, rows_per_task=500_000).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    sets = [[F.col(c) for c in (*columns, destination)] for columns in LEVELS.values()]
    # NULL can be a value or a column left out; only the grouping bits tell.
    level = F.when(F.grouping("airline") == 0, F.when(F.grouping("sourceAirport") == 0, "airline_source").otherwise("airline"))
    level = level.otherwise(F.when(F.grouping("sourceAirport") == 0, "source").otherwise("all"))
    per_destination = counted.groupingSets(sets, *keys).agg(F.sum("_rows").alias("_rows"), level.alias("level"))
    return per_destination.groupBy("level", "airline", *SOURCE_KEY).agg(
        F.sum("_rows").alias(COUNT_COLUMN), F.count(destination).alias("distinctDestinations")
    )


def route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report of all routes at four levels."""
    return report_by_level(read_table(spark, tables_dir, "flight_routes"))
