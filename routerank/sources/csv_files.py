"""Headed CSV landings: the files the batch and streaming jobs exchange.

Writers keep values byte for byte (no trimming; quotes doubled inside quoted values), and readers
bind columns by header name. An empty string may come back as NULL; nothing else changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routerank.functions.projection import conform, select_schema
from routerank.schemas import ROUTE_FIELDS, ROUTE_SCHEMA

# Timestamps keep their microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as headed CSV files under ``path``; ``single_file`` gathers it into one part.

    Only use ``single_file`` for results of a bounded size, such as a top-N.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_landed_routes(spark: SparkSession, path: str, schema: T.StructType = ROUTE_SCHEMA) -> DataFrame:
    """Read every CSV file of a landing folder as one table, columns bound by header name.

    Values stay text. Extra columns are dropped; a missing route column is an error. Every file's
    header is checked against the first one, so a file with reordered columns fails the read
    instead of being silently mislabelled.
    """
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    return conform(raw, schema)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by :func:`write_csv` with a known schema."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


# Tried in this order; a column that fits none stays text.
INFERRED_TYPES = ("int", "bigint", "double", "boolean")


def _fits(value: Column, kind: str) -> Column:
    """Whether a text reads as ``kind``. A cast would also take flags such as ``Y`` as booleans."""
    return F.lower(value).isin("true", "false") if kind == "boolean" else value.try_cast(kind).isNotNull()


def read_feed_inferred(spark: SparkSession, paths: str | list[str], header: bool = False) -> DataFrame:
    """Read raw feed files with the nine route columns typed by their values.

    Every line is read as nine text fields, so short lines lose nothing of the others. One pass
    over the data then finds each column's narrowest type. An all-numeric id such as ``007`` turns
    into ``7``; use this to profile a feed, not to land it.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower())
    if header:
        text = select_schema(reader.csv(paths), ROUTE_FIELDS)
    else:
        text = reader.schema(ROUTE_SCHEMA).csv(paths)
    # Missing values fit any type; a column without values stays text.
    fits = [
        F.bool_and(F.when(F.col(c).isNotNull(), _fits(F.col(c), kind))).alias(f"{c}:{kind}")
        for c in ROUTE_FIELDS
        for kind in INFERRED_TYPES
    ]
    found = text.agg(*fits).first()
    kinds = {c: next((k for k in INFERRED_TYPES if found[f"{c}:{k}"]), "string") for c in ROUTE_FIELDS}
    return text.select(*[F.col(c).cast(kind).alias(c) for c, kind in kinds.items()])
