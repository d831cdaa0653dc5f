"""How rows are spread over output files and over the tasks that group them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routerank.workspace import new_run_dir

_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# monotonically_increasing_id keeps a row's place in its partition in these bits.
_PLACE = (1 << 33) - 1


def reshard(df: DataFrame, files: int = 6) -> DataFrame:
    """Deal the rows in turn over ``files`` partitions, so a write yields that many even files.

    No row is changed, dropped or gathered on one machine. One task writes each file, however many
    rows it has. To give that task little to read, the tasks that hold the rows first deal them into
    Parquet folders, one for each file, in a fresh folder under the shared root.
    """
    if isinstance(files, bool) or not isinstance(files, int) or files < 1:
        raise ValueError(f"files must be a whole number of at least 1, got {files!r}")
    spark = df.sparkSession
    dealt_dir = f"{new_run_dir(spark, 'dealt')}/rows"
    turn = F.spark_partition_id() + F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))
    writers = spark.conf.get(_OPEN_WRITERS)
    # With a writer open for each folder, no task has to sort its rows by folder.
    spark.conf.set(_OPEN_WRITERS, str(files))
    try:
        dealt = df.withColumn("_file", F.pmod(turn, F.lit(files)).cast("int"))
        dealt.write.partitionBy("_file").parquet(dealt_dir)
    finally:
        spark.conf.set(_OPEN_WRITERS, writers)
    rows = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_file", T.IntegerType())])).parquet(dealt_dir)
    parts = [rows.where(F.col("_file") == i).coalesce(1) for i in range(files)]
    # A union of single partitions alone would be one partition; the last part holds no rows and has none.
    parts.append(rows.where(F.col("_file") == files))
    return reduce(DataFrame.union, parts).drop("_file")


def spread_by_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = 1_000_000) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many partitions as the number of rows needs.

    For grouping by keys that hardly repeat. Counting them before a shuffle saves nothing then, and a
    task would hold nearly every row of its input in memory. The rows are counted first, which
    Parquet tables answer from their footers.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, *keys)
