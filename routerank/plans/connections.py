"""Reach of a source airport: direct destinations, and those with one change of plane."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.operators.counting import count_by_key
from routerank.operators.ranking import number_rows
from routerank.schemas import SOURCE_KEY
from routerank.sources.tables import read_table

# Per source key, different destination codes reached directly and with at most one change.
DESTINATIONS_WITH_ONE_CHANGE_SQL = """
WITH direct AS (
  SELECT DISTINCT sourceAirport, sourceAirportId, destinationAirport AS d
  FROM flight_routes
  WHERE destinationAirport IS NOT NULL AND destinationAirport IS DISTINCT FROM sourceAirport
), reached AS (
  SELECT * FROM direct
  UNION
  SELECT a.sourceAirport, a.sourceAirportId, b.destinationAirport
  FROM direct a JOIN flight_routes b ON b.sourceAirport = a.d
  WHERE b.destinationAirport IS NOT NULL AND b.destinationAirport IS DISTINCT FROM a.sourceAirport
)
SELECT k.sourceAirport, k.sourceAirportId,
       (SELECT count(*) FROM direct x WHERE x.sourceAirport IS NOT DISTINCT FROM k.sourceAirport
          AND x.sourceAirportId IS NOT DISTINCT FROM k.sourceAirportId) AS directDestinations,
       (SELECT count(*) FROM reached x WHERE x.sourceAirport IS NOT DISTINCT FROM k.sourceAirport
          AND x.sourceAirportId IS NOT DISTINCT FROM k.sourceAirportId) AS reachableDestinations
FROM (SELECT DISTINCT sourceAirport, sourceAirportId FROM flight_routes) k
"""


_REACHED = "sourceAirport string, sourceAirportId string, directDestinations long, reachableDestinations long"


def _count_reached(keys: pd.DataFrame, onward: pd.DataFrame, block_bits: int) -> pd.DataFrame:
    """Count one block's airports that each key reaches: the union of its changes' bitmaps."""
    bitmaps = np.frombuffer(b"".join(onward["onward"]), np.uint8).reshape(-1, block_bits // 8)
    changes, counts = pd.Index(onward["change"]), []
    for own, block, direct in zip(keys["own"], keys["block"], keys["direct"]):
        rows = changes.get_indexer(direct)
        reached = np.bitwise_or.reduce(bitmaps[rows[rows >= 0]], axis=0)
        if own // block_bits == block:
            byte, bit = divmod(own % block_bits, 8)
            reached[byte] &= 255 - (1 << bit)
        counts.append(int(np.bitwise_count(reached).sum()))
    return keys[list(SOURCE_KEY)].assign(directDestinations=keys["direct"].map(len), reachableDestinations=counts)


def reachable_destinations(routes: DataFrame, block_bits: int = 8192) -> DataFrame:
    """``directDestinations`` and ``reachableDestinations`` of every source key.

    The trips with a change far outnumber the routes, so they are never listed. Each airport has
    bitmaps of the destinations that follow it, and a key's destinations are the union of the bitmaps
    of its direct ones. Tasks take a share of the keys and a block of the destinations each. The
    key's own code is neither a destination nor a place to change. Keys that lead nowhere have zeros.
    A block has ``block_bits`` destinations: a multiple of 8, at most the 32768 of Spark's bitmaps.
    """
    source, destination = F.col("sourceAirport"), F.col("destinationAirport")
    shares = routes.sparkSession.sparkContext.defaultParallelism
    arriving = count_by_key(routes.where(destination.isNotNull()), ("destinationAirport",), None, "routes")
    numbered = number_rows(arriving, ("destinationAirport",), "routes", "number")
    codes = numbered.select(F.col("destinationAirport").alias("code"), (F.col("number") - 1).alias("number"))
    own = codes.select(F.col("code").alias("sourceAirport"), F.col("number").alias("own"))
    # A last row without a code keeps one block when no route names a destination.
    last = codes.agg(F.coalesce(F.max("number"), F.lit(0)).alias("last"))

    pairs = routes.select(*SOURCE_KEY, "destinationAirport").distinct()
    pairs = pairs.join(codes, destination == F.col("code"), "left").join(own, "sourceAirport", "left")
    keys = (
        pairs.groupBy(*SOURCE_KEY)
        .agg(
            F.coalesce(F.first("own"), F.lit(-1)).alias("own"),
            F.collect_list(F.when(~destination.eqNullSafe(source), F.col("number"))).alias("direct"),
        )
        .crossJoin(F.broadcast(last))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / block_bits).cast("int"))))
        .withColumn("share", F.pmod(F.hash(*SOURCE_KEY), F.lit(shares)))
        .drop("last")
    )
    # A direct destination is reached itself, so each airport also follows itself.
    follows = pairs.where("own IS NOT NULL AND number IS NOT NULL").select(F.col("own").alias("change"), "number")
    follows = follows.union(codes.select("number", "number"))
    place = F.col("number") % block_bits
    onward = (
        follows.groupBy("change", F.floor(F.col("number") / block_bits).cast("int").alias("block"))
        .agg(F.substring(F.bitmap_construct_agg(place.cast("long")), 1, block_bits // 8).alias("onward"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    )
    reached = (
        keys.groupBy("share", "block")
        .cogroup(onward.groupBy("share", "block"))
        .applyInPandas(lambda left, right: _count_reached(left, right, block_bits), _REACHED)
    )
    return reached.groupBy(*SOURCE_KEY).agg(
        F.max("directDestinations").alias("directDestinations"),
        F.sum("reachableDestinations").alias("reachableDestinations"),
    )


def destinations_with_one_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source airport, how many airports lie within one change of plane."""
    return reachable_destinations(read_table(spark, tables_dir, "flight_routes"))
