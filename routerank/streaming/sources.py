"""The landing folder read as a stream of route files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routerank.schemas import ROUTE_SCHEMA
from routerank.sources.csv_files import CSV_READ_OPTIONS


def route_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType = ROUTE_SCHEMA,
    max_files_per_trigger: int | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """New headed CSV files of ``landing_dir`` as a stream of rows of ``schema``.

    Files are taken in modification-time order. ``max_files_per_trigger`` limits how many new files
    one micro-batch reads. Each file's header must list the schema's names in order; a file with
    other or reordered names fails the query rather than being bound by position.
    """
    reader = (
        spark.readStream.options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("columnPruning", "false")  # or only the headers of used columns are checked
        .schema(schema)
    )
    if max_files_per_trigger is not None:
        if isinstance(max_files_per_trigger, bool) or max_files_per_trigger < 1:
            raise ValueError(f"max_files_per_trigger must be at least 1, got {max_files_per_trigger!r}")
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.csv(landing_dir)
    if with_file_name:
        stream = stream.select("*", F.col("_metadata.file_name").alias("fileName"))
    return stream
