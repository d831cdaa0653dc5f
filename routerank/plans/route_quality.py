"""Data-quality checks on the landed routes: repeats, key consistency and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routerank.operators.profiles import missing_value_profile, repeated_rows, values_with_many_partners
from routerank.schemas import ROUTE_FIELDS
from routerank.sources.tables import read_table

_ALL_FIELDS = ", ".join(ROUTE_FIELDS)

# Route rows occurring more than once, with their number of copies.
DUPLICATE_ROUTE_ROWS_SQL = f"""
SELECT {_ALL_FIELDS}, count(*) AS copies
FROM flight_routes
GROUP BY {_ALL_FIELDS}
HAVING count(*) >= 2
"""

# Source codes seen with two or more distinct ids.
CODES_WITH_MANY_IDS_SQL = """
SELECT sourceAirport, count(DISTINCT sourceAirportId) AS idCount,
       list_sort(list(DISTINCT sourceAirportId)) AS ids
FROM flight_routes
WHERE sourceAirport IS NOT NULL AND sourceAirportId IS NOT NULL
GROUP BY sourceAirport
HAVING count(DISTINCT sourceAirportId) >= 2
"""

# Source ids seen with two or more distinct codes.
IDS_WITH_MANY_CODES_SQL = """
SELECT sourceAirportId, count(DISTINCT sourceAirport) AS codeCount,
       list_sort(list(DISTINCT sourceAirport)) AS codes
FROM flight_routes
WHERE sourceAirport IS NOT NULL AND sourceAirportId IS NOT NULL
GROUP BY sourceAirportId
HAVING count(DISTINCT sourceAirport) >= 2
"""

# Per route column: NULLs, empty strings and exact \\N markers.
ROUTE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS columnName, count(*) FILTER (WHERE {c} IS NULL) AS nullValues,
       count(*) FILTER (WHERE {c} = '') AS emptyValues,
       count(*) FILTER (WHERE {c} = chr(92) || 'N') AS nullMarkers
FROM flight_routes"""
    for c in ROUTE_FIELDS
)


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_routes")


def duplicate_route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route row that occurs at least twice, with how many copies the table holds."""
    return repeated_rows(_routes(spark, tables_dir), ROUTE_FIELDS, "copies")


def codes_with_many_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source codes that appear with more than one id, with the sorted ids."""
    return values_with_many_partners(
        _routes(spark, tables_dir), "sourceAirport", "sourceAirportId", "idCount", "ids"
    )


def ids_with_many_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids that appear with more than one code, with the sorted codes."""
    return values_with_many_partners(
        _routes(spark, tables_dir), "sourceAirportId", "sourceAirport", "codeCount", "codes"
    )


def route_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route column, how many values are NULL, empty or the ``\\N`` marker."""
    return missing_value_profile(_routes(spark, tables_dir), ROUTE_FIELDS)
