"""Column layouts and file layouts of the route tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.functions.projection import select_schema, select_sorted_schema
from routerank.operators.layout import reshard
from routerank.plans.jobs import land_routes
from routerank.schemas import ROUTE_FIELDS, ROUTE_SCHEMA
from routerank.sources.csv_files import read_landed_routes
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

# The nine route fields of route_arrivals, in declared order.
PROJECT_ROUTE_SCHEMA_SQL = f"SELECT {', '.join(ROUTE_FIELDS)} FROM route_arrivals"

# The nine route fields of route_arrivals, in descending name order.
PROJECT_SORTED_SCHEMA_SQL = f"SELECT {', '.join(sorted(ROUTE_FIELDS, reverse=True))} FROM route_arrivals"

# flight_routes after a CSV round trip: only empty strings change, to NULL.
LANDED_ROUTES_ROUNDTRIP_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in ROUTE_FIELDS) + " FROM flight_routes"
)


def project_route_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine route fields of ``route_arrivals`` by name, in declared order; the rest dropped."""
    return select_schema(read_table(spark, tables_dir, "route_arrivals"), ROUTE_SCHEMA)


def project_sorted_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine route fields of ``route_arrivals`` in descending order of their names."""
    return select_sorted_schema(read_table(spark, tables_dir, "route_arrivals"), ROUTE_SCHEMA)


def reshard_routes(
    spark: SparkSession, tables_dir: str, files: int = 6, output_dir: str | None = None
) -> DataFrame:
    """Write ``flight_routes`` as ``files`` even Parquet files and read them back with ``fileIndex``.

    ``fileIndex`` is the writing task's number, taken from the part file's name.
    """
    output_dir = output_dir or f"{new_run_dir(spark, 'reshard')}/files"
    routes = select_schema(read_table(spark, tables_dir, "flight_routes"), ROUTE_SCHEMA)
    reshard(routes, files).write.mode("overwrite").parquet(output_dir)
    back = spark.read.parquet(output_dir).withColumn("_file", F.col("_metadata.file_name"))
    index = F.regexp_extract(F.col("_file"), r"^part-(\d+)", 1).cast("int")
    return back.withColumn("fileIndex", index).drop("_file")


def landed_routes_roundtrip(
    spark: SparkSession, tables_dir: str, files: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Write ``flight_routes`` as headed CSV files and read the folder back by header name.

    Without ``files`` there is one for each of the cluster's parallel tasks.
    """
    files = files or max(2, spark.sparkContext.defaultParallelism)
    output_dir = output_dir or f"{new_run_dir(spark, 'roundtrip')}/files"
    land_routes(read_table(spark, tables_dir, "flight_routes"), output_dir, files)
    return read_landed_routes(spark, output_dir)
