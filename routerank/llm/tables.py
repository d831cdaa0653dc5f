"""Shared table steps: written intermediate tables, and positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routerank.workspace import new_run_dir


def write_table(df: DataFrame, label: str) -> DataFrame:
    """Write rows once to the shared folder and read them back.

    This cuts the lineage, and tells Spark the table's true size: a later join broadcasts it only
    if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def place_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add each row's position 0, 1, 2, ... in the given order, without a single-task sort.

    Rows are range-partitioned and sorted, and written with their place inside the partition. Only
    one row per partition is gathered, to turn those places into positions. ``order`` should be
    total: rows that tie get neighbouring positions in any order.
    """
    row_bits = 33  # monotonically_increasing_id keeps the partition number above these bits
    placed = write_table(
        df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()), "placed"
    )
    part = F.shiftright("_row_id", row_bits)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    place = F.col("_row_id").bitwiseAND(F.lit((1 << row_bits) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + place)
        .drop("_row_id", "_part", "_offset")
    )


def total_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in the given (total) order.

    Sums run inside range partitions; the partitions' totals, one row each, shift them.
    """
    placed = write_table(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered"
    )
    earlier = (Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(*earlier)), F.lit(0)
        ).alias("_offset"),
    )
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(*earlier))
    return (
        placed.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_part", "_inside", "_offset")
    )
