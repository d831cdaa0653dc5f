"""Top-N overall, top-N per group, and a full distributed ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routerank.functions.ordering import rank_order
from routerank.params import check_top_n
from routerank.schemas import COUNT_COLUMN, SOURCE_KEY
from routerank.workspace import ensure_plan_checkpoints

# Row ids from monotonically_increasing_id keep the partition index above this many bits.
_ROW_BITS = 33


def top_n(
    df: DataFrame, n: int | str, keys: Sequence[str] = SOURCE_KEY, count_col: str = COUNT_COLUMN
) -> DataFrame:
    """The first N rows in rank order; a tie at the cut is broken by the order, never kept.

    Planned as one ``TakeOrderedAndProject``: each task keeps its own N best rows and only those
    are merged, so the final step sees N rows per task, not the whole table.
    """
    n = check_top_n(n)
    return df.orderBy(*rank_order(count_col, keys)).limit(n)


def top_n_per_group(
    df: DataFrame,
    n: int | str,
    group_cols: Sequence[str],
    keys: Sequence[str] = SOURCE_KEY,
    count_col: str = COUNT_COLUMN,
) -> DataFrame:
    """The first N rows of every group in rank order; groups with fewer rows keep them all.

    ``row_number`` with a filter is planned with a group limit on both sides of the shuffle, so
    each task ships at most N rows per group (for N up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default; beyond it every row of a
    group is shuffled).
    """
    n = check_top_n(n)
    ordered = Window.partitionBy(*group_cols).orderBy(*rank_order(count_col, keys))
    return (
        df.withColumn("_rank", F.row_number().over(ordered))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str] = SOURCE_KEY,
    count_col: str = COUNT_COLUMN,
    name: str = "rank",
) -> DataFrame:
    """Number all rows 1, 2, 3, ... in rank order, with no gaps and no shared numbers.

    A window without partitions would pull every row into one task. Instead the rows are
    range-partitioned and sorted, the sorted layout is checkpointed so it cannot change between
    uses, and each row's number is its partition's offset plus its place inside the partition.
    Only one row per partition is gathered to compute the offsets.
    """
    ensure_plan_checkpoints(df.sparkSession)
    order = rank_order(count_col, keys)
    placed = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    mask = (1 << _ROW_BITS) - 1
    with_parts = placed.withColumn("_part", F.shiftright("_row_id", _ROW_BITS)).withColumn(
        "_pos", F.col("_row_id").bitwiseAND(F.lit(mask))
    )
    sizes = with_parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = with_parts.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return numbered.drop("_row_id", "_part", "_pos", "_offset")
