"""Counts and rankings of route keys over the ``flight_routes`` table.

Every ranking uses one order: count descending, then the key columns ascending by code point with
NULLs first. Keys are exact strings; ``\\N`` and NULL are ordinary key values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.operators.counting import count_by_key, count_distinct_by_key
from routerank.operators.ranking import number_rows, top_n
from routerank.params import check_top_n
from routerank.plans.jobs import land_routes, publish_top_sources, top_sources
from routerank.schemas import AIRLINE_KEY, COUNT_COLUMN, DESTINATION_KEY, SOURCE_KEY, UNKNOWN_MARKER
from routerank.sources.csv_files import read_landed_routes
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

# Routes that name a destination, per source key.
ROUTE_COUNTS_SQL = """
SELECT sourceAirport, sourceAirportId, count(destinationAirport) AS countRoutes
FROM flight_routes
GROUP BY sourceAirport, sourceAirportId
"""

# Every route row per source key.
ROUTE_ROW_COUNTS_SQL = """
SELECT sourceAirport, sourceAirportId, count(*) AS countRoutes
FROM flight_routes
GROUP BY sourceAirport, sourceAirportId
"""

# Every source key with its place in the overall ranking.
RANK_ALL_SOURCES_SQL = """
SELECT sourceAirport, sourceAirportId, countRoutes,
       CAST(row_number() OVER (ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST,
                                        sourceAirportId ASC NULLS FIRST) AS INTEGER) AS sourceRank
FROM (SELECT sourceAirport, sourceAirportId, count(destinationAirport) AS countRoutes
      FROM flight_routes GROUP BY sourceAirport, sourceAirportId)
"""

# The ten busiest source keys by routes with a destination.
TOP_SOURCE_AIRPORTS_SQL = """
SELECT sourceAirport, sourceAirportId, count(destinationAirport) AS countRoutes
FROM flight_routes
GROUP BY sourceAirport, sourceAirportId
ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST, sourceAirportId ASC NULLS FIRST
LIMIT 10
"""

# The ten busiest source keys by route rows.
TOP_SOURCES_ROW_COUNT_SQL = """
SELECT sourceAirport, sourceAirportId, count(*) AS countRoutes
FROM flight_routes
GROUP BY sourceAirport, sourceAirportId
ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST, sourceAirportId ASC NULLS FIRST
LIMIT 10
"""

# The ten busiest source keys once the \\N id marker is read as NULL.
TOP_SOURCES_NORMALIZED_IDS_SQL = """
SELECT sourceAirport, sourceAirportId, count(destinationAirport) AS countRoutes
FROM (SELECT sourceAirport, nullif(sourceAirportId, chr(92) || 'N') AS sourceAirportId,
             destinationAirport FROM flight_routes)
GROUP BY sourceAirport, sourceAirportId
ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST, sourceAirportId ASC NULLS FIRST
LIMIT 10
"""

# The ten busiest destination keys by routes from a named source.
TOP_DESTINATION_AIRPORTS_SQL = """
SELECT destinationAirport, destinationAirportId, count(sourceAirport) AS countRoutes
FROM flight_routes
GROUP BY destinationAirport, destinationAirportId
ORDER BY countRoutes DESC, destinationAirport ASC NULLS FIRST, destinationAirportId ASC NULLS FIRST
LIMIT 10
"""

# The ten airlines operating the most route rows.
TOP_AIRLINES_BY_ROUTES_SQL = """
SELECT airline, airlineId, count(*) AS countRoutes
FROM flight_routes
GROUP BY airline, airlineId
ORDER BY countRoutes DESC, airline ASC NULLS FIRST, airlineId ASC NULLS FIRST
LIMIT 10
"""

# The ten source keys serving the most different destinations.
TOP_SOURCES_DISTINCT_DESTINATIONS_SQL = """
SELECT sourceAirport, sourceAirportId, count(DISTINCT destinationAirport) AS countDestinations
FROM flight_routes
GROUP BY sourceAirport, sourceAirportId
ORDER BY countDestinations DESC, sourceAirport ASC NULLS FIRST, sourceAirportId ASC NULLS FIRST
LIMIT 10
"""

# The ten busiest source keys after landing as CSV, where an empty string reads back as NULL.
LANDED_TOP_SOURCES_SQL = """
SELECT sourceAirport, sourceAirportId, count(destinationAirport) AS countRoutes
FROM (SELECT nullif(sourceAirport, '') AS sourceAirport, nullif(sourceAirportId, '') AS sourceAirportId,
             nullif(destinationAirport, '') AS destinationAirport FROM flight_routes)
GROUP BY sourceAirport, sourceAirportId
ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST, sourceAirportId ASC NULLS FIRST
LIMIT 10
"""

# The ten busiest (source, destination) code pairs by route rows.
TOP_ROUTE_PAIRS_SQL = """
SELECT sourceAirport, destinationAirport, count(*) AS countRoutes
FROM flight_routes
GROUP BY sourceAirport, destinationAirport
ORDER BY countRoutes DESC, sourceAirport ASC NULLS FIRST, destinationAirport ASC NULLS FIRST
LIMIT 10
"""


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_routes")


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source key, the routes that name a destination (0 when none does)."""
    return count_by_key(_routes(spark, tables_dir), SOURCE_KEY, "destinationAirport")


def route_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source key, every route row, whatever its destination holds."""
    return count_by_key(_routes(spark, tables_dir), SOURCE_KEY, None)


def rank_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source key with its route count and its 1-based place in the overall ranking."""
    counts = count_by_key(_routes(spark, tables_dir), SOURCE_KEY, "destinationAirport")
    ranked = number_rows(counts, SOURCE_KEY, COUNT_COLUMN, "sourceRank")
    return ranked.select(*SOURCE_KEY, COUNT_COLUMN, "sourceRank")


def top_source_airports(
    spark: SparkSession, tables_dir: str, n: int | str = 10, output_dir: str | None = None
) -> DataFrame:
    """Batch job: the N busiest source keys, written as one headed CSV file and read back.

    N is checked before the table is read. The scan reads only the three columns the count needs.
    Without ``output_dir`` the file goes to a fresh folder under the shared checkpoint root.
    """
    n = check_top_n(n)
    output_dir = output_dir or f"{new_run_dir(spark, 'top-source-airports')}/output"
    return publish_top_sources(spark, _routes(spark, tables_dir), output_dir, n)


def landed_top_sources(
    spark: SparkSession, tables_dir: str, n: int | str = 10, run_dir: str | None = None
) -> DataFrame:
    """The batch pipeline end to end: land the routes as headed CSV files, read the landing
    back by header name, rank it, and publish the top N as one CSV file."""
    n = check_top_n(n)
    run_dir = run_dir or new_run_dir(spark, "landed-top-sources")
    land_routes(_routes(spark, tables_dir), f"{run_dir}/landing", files=None)
    routes = read_landed_routes(spark, f"{run_dir}/landing")
    return publish_top_sources(spark, routes, f"{run_dir}/output", n)


def top_sources_row_count(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest source keys by route rows, NULL destinations included, as the streams count."""
    return top_sources(_routes(spark, tables_dir), n, count_col=None)


def top_sources_normalized_ids(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest source keys when the exact ``\\N`` id marker is read as NULL first."""
    routes = _routes(spark, tables_dir)
    marker = F.col("sourceAirportId") == F.lit(UNKNOWN_MARKER)
    normalized = routes.withColumn(
        "sourceAirportId", F.when(marker, F.lit(None).cast("string")).otherwise(F.col("sourceAirportId"))
    )
    return top_sources(normalized, n)


def top_destination_airports(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest destination keys by routes that come from a named source airport."""
    counts = count_by_key(_routes(spark, tables_dir), DESTINATION_KEY, "sourceAirport")
    return top_n(counts, n, DESTINATION_KEY)


def top_airlines_by_routes(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N airline keys operating the most route rows."""
    counts = count_by_key(_routes(spark, tables_dir), AIRLINE_KEY, None)
    return top_n(counts, n, AIRLINE_KEY)


def top_sources_distinct_destinations(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N source keys serving the most different destinations; repeated routes do not count."""
    counts = count_distinct_by_key(
        _routes(spark, tables_dir), SOURCE_KEY, "destinationAirport", "countDestinations"
    )
    return top_n(counts, n, SOURCE_KEY, "countDestinations")


def top_route_pairs(spark: SparkSession, tables_dir: str, n: int | str = 10) -> DataFrame:
    """The N busiest corridors: (source code, destination code) pairs by route rows, repeats counted."""
    pair = ("sourceAirport", "destinationAirport")
    return top_n(count_by_key(_routes(spark, tables_dir), pair, None), n, pair)
