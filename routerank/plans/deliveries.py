"""Checks on what was delivered: redelivered routes, and changes that a new download brings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.operators.layout import spread_by_keys
from routerank.plans.feed_jobs import PARSE_FEED_LINES_SQL, parse_feed_lines
from routerank.schemas import ROUTE_FIELDS
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

DELIVERY_FIELDS = (*ROUTE_FIELDS, "eventTs")
# What tells one route from another when two downloads are compared.
ROUTE_IDENTITY = ROUTE_FIELDS[:6]

# Arrivals whose delivery no earlier file holds.
LAND_WITHOUT_REDELIVERIES_SQL = f"""
SELECT {", ".join(DELIVERY_FIELDS)}, fileNo
FROM route_arrivals
QUALIFY fileNo = min(fileNo) OVER (PARTITION BY {", ".join(DELIVERY_FIELDS)})
"""

_IDENTITY_OR_NULL = ", ".join(f"nullif({c}, '') AS {c}" for c in ROUTE_IDENTITY)

# Routes that the landing and the new download hold a different number of times.
LANDING_REFRESH_CHANGES_SQL = f"""
SELECT {", ".join(ROUTE_IDENTITY)},
       count(*) FILTER (WHERE landed) AS landedRows, count(*) FILTER (WHERE NOT landed) AS feedRows
FROM (SELECT {_IDENTITY_OR_NULL}, true AS landed FROM flight_routes
      UNION ALL
      SELECT {_IDENTITY_OR_NULL}, false FROM ({PARSE_FEED_LINES_SQL}))
GROUP BY {", ".join(ROUTE_IDENTITY)}
HAVING landedRows <> feedRows
"""


def mark_redeliveries(arrivals: DataFrame) -> DataFrame:
    """Add ``isRedelivery``: whether a file with a lower number holds the same delivery.

    Only deliveries that occur in several files are joined back, and those are few. Repeats inside
    one file are routes of their own.
    """
    repeated = (
        arrivals.groupBy(*DELIVERY_FIELDS)
        .agg(F.min("fileNo").alias("_first"), F.max("fileNo").alias("_last"))
        .where("_first < _last")
        .select(*[F.col(c).alias(f"_{c}") for c in DELIVERY_FIELDS], "_first")
    )
    same = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DELIVERY_FIELDS]
    )
    later = F.coalesce(F.col("fileNo") > F.col("_first"), F.lit(False))
    return arrivals.join(repeated, same, "left").select(*arrivals.columns, later.alias("isRedelivery"))


def land_without_redeliveries(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the arrivals that are new, set redeliveries aside, and return the landing.

    Both are Parquet, in the folders ``isRedelivery=false`` and ``isRedelivery=true`` of a landing
    that replaces an earlier one in ``run_dir``.
    """
    landing = f"{run_dir or new_run_dir(spark, 'deliveries')}/landing"
    arrivals = read_table(spark, tables_dir, "route_arrivals").select(*DELIVERY_FIELDS, "fileNo")
    marked = mark_redeliveries(arrivals)
    marked.write.mode("overwrite").partitionBy("isRedelivery").parquet(landing)
    return spark.read.schema(marked.schema).parquet(landing).where("NOT isRedelivery").drop("isRedelivery")


def compare_route_rows(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Routes whose number of rows differs: ``landedRows`` against ``feedRows``.

    Most routes occur once on a side, so rows are spread by route before they are counted. An empty string counts as NULL on both sides.
    """
    identity = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ROUTE_IDENTITY]
    both = landed.select(*identity, F.lit(1).alias("landed"), F.lit(0).alias("fed")).union(
        feed.select(*identity, F.lit(0), F.lit(1))
    )
    counts = spread_by_keys(both, ROUTE_IDENTITY).groupBy(*ROUTE_IDENTITY).agg(
        F.sum("landed").alias("landedRows"), F.sum("fed").alias("feedRows")
    )
    return counts.where("landedRows != feedRows")


def landing_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would change if the parsed feed replaced the landed routes."""
    return compare_route_rows(
        read_table(spark, tables_dir, "flight_routes"), parse_feed_lines(spark, tables_dir)
    )
