"""Standing ranking job: after each landing file, the busiest sources so far and their place before.

Every row is counted per source key, and the counts of all keys go to each micro-batch. The batch
publishes the first N and looks up where each stood after the batch before. Publications go to one
``batchId=<id>`` folder per batch, which a retried batch replaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routerank.functions.ordering import rank_order
from routerank.operators.counting import count_by_key
from routerank.operators.ranking import top_n
from routerank.params import check_top_n
from routerank.schemas import AIRPORT_COUNT_SCHEMA, COUNT_COLUMN, ROUTE_SCHEMA, SOURCE_KEY
from routerank.streaming.batch_memory import BatchMemory
from routerank.streaming.runner import ROCKSDB_STATE, start_query, state_conf, with_trigger
from routerank.streaming.sources import route_file_stream
from routerank.workspace import create_folder

LIVE_RANKING_SCHEMA = T.StructType(
    AIRPORT_COUNT_SCHEMA.fields
    + [T.StructField("sourceRank", T.IntegerType()), T.StructField("previousRank", T.IntegerType())]
)


def _place(prefix: str = "") -> Column:
    """A key's place in rank order as one comparable value: smaller is better, NULLs come first."""
    return F.struct((-F.col(f"{prefix}{COUNT_COLUMN}")).alias("count"), *[F.col(f"{prefix}{c}").alias(c) for c in SOURCE_KEY])


def rank_with_previous(totals: DataFrame, earlier: DataFrame, n: int | str = 10) -> DataFrame:
    """The first N keys of ``totals`` with ``sourceRank`` and their ``previousRank`` in ``earlier``.

    Both tables hold ``countRoutes`` of every key. A previous place is one more than the number of
    keys that stood before it. They are counted by one pass over ``earlier`` against the N leaders, so
    its keys are never sorted. A key that ``earlier`` lacks has no previous rank.
    """
    leaders = top_n(totals, n)
    leaders = leaders.withColumn(
        "sourceRank", F.row_number().over(Window.orderBy(*rank_order(COUNT_COLUMN, SOURCE_KEY)))
    )
    old = earlier.select(*[F.col(c).alias(f"_{c}") for c in (*SOURCE_KEY, COUNT_COLUMN)])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SOURCE_KEY])
    stood = leaders.join(old, same).select(*SOURCE_KEY, _place("_").alias("_stood"))
    before = old.join(F.broadcast(stood), _place("_") <= F.col("_stood"))  # N rows
    ranks = before.groupBy(*SOURCE_KEY).agg(F.count(F.lit(1)).cast("int").alias("_rank"))
    ranks = ranks.select(*[F.col(c).alias(f"_{c}") for c in SOURCE_KEY], F.col("_rank").alias("previousRank"))
    return leaders.join(ranks, same, "left").select(*LIVE_RANKING_SCHEMA.names)


def start_live_ranking_job(
    spark: SparkSession,
    landing_dir: str,
    ranking_dir: str,
    memory_dir: str,
    checkpoint_dir: str,
    *,
    n: int | str = 10,
    schema: T.StructType = ROUTE_SCHEMA,
    max_files_per_trigger: int | None = 1,
    trigger_seconds: int | None = 10,
    state_settings: dict[str, str] | None = ROCKSDB_STATE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the standing ranking: one new file every ten seconds until stopped.

    ``ranking_dir`` gets each batch's ranking, and ``memory_dir`` the counts that the next batch
    compares with. Both belong to the checkpoint. ``trigger_seconds=None`` drains the present files.
    """
    n = check_top_n(n)
    totals = count_by_key(route_file_stream(spark, landing_dir, schema, max_files_per_trigger), count_col=None)
    create_folder(spark, ranking_dir)
    memory = BatchMemory(memory_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = memory.keep(batch, batch_id)
        ranking = rank_with_previous(kept, memory.earlier(kept, batch_id), n)
        ranking.write.mode("overwrite").parquet(f"{ranking_dir.rstrip('/')}/batchId={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return start_query(spark, with_trigger(writer, trigger_seconds), state_conf(state_settings, state_partitions))
