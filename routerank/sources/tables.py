"""Read the route tables of a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame; the Parquet scan prunes and pushes down."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
