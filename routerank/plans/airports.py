"""What the routes tell about airports: a directory of them, and their weight in the network."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.schemas import UNKNOWN_MARKER
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

# Airports by trimmed upper-case code, with the id that each has most often.
AIRPORT_DIRECTORY_SQL = r"""
WITH ends AS (
  SELECT sourceAirport AS code, sourceAirportId AS id, 1 AS departure FROM flight_routes
  UNION ALL SELECT destinationAirport, destinationAirportId, 0 FROM flight_routes
), named AS (
  SELECT translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS airport,
         code, departure, CASE WHEN id NOT IN ('', '\N') THEN id END AS id
  FROM ends WHERE trim(code, ' ') <> ''
), ids AS (
  SELECT airport, id, row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, id) AS place
  FROM named WHERE id IS NOT NULL GROUP BY airport, id
), airports AS (
  SELECT airport, list(DISTINCT code ORDER BY code) AS spellings,
         sum(departure)::BIGINT AS departures, sum(1 - departure)::BIGINT AS arrivals
  FROM named GROUP BY airport
)
SELECT a.airport, i.id AS airportId,
       i.id IS NOT NULL AND count(*) OVER (PARTITION BY i.id) > 1 AS idShared,
       a.spellings, a.departures, a.arrivals
FROM airports a LEFT JOIN ids i ON i.airport = a.airport AND i.place = 1
"""


def airport_code(code: Column) -> Column:
    """A code without outer spaces and in capitals (a to z only); NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(code), ascii_lowercase, ascii_uppercase), F.lit(""))


def directory(routes: DataFrame) -> DataFrame:
    """``airport, airportId, idShared, spellings, departures, arrivals``: every airport once.

    ``airportId`` is the id that comes with the airport most often, ties to the first by code point.
    Routes are counted per code and id first, so a busy airport doesn't burden one task.
    """

    def end(code: str, code_id: str, departures: int) -> Column:
        return F.struct(
            F.col(code).alias("code"), F.col(code_id).alias("id"),
            F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"),
        )

    ends = F.inline(
        F.array(end("sourceAirport", "sourceAirportId", 1), end("destinationAirport", "destinationAirportId", 0))
    )
    totals = [F.sum(c).alias(c) for c in ("departures", "arrivals")]
    known_id = F.when(~F.col("id").isin("", UNKNOWN_MARKER), F.col("id"))
    by_id = (
        routes.select(ends)
        .groupBy("code", "id")
        .agg(*totals)
        .withColumns({"airport": airport_code(F.col("code")), "id": known_id})
        .where("airport IS NOT NULL")
        .groupBy("airport", "id")
        .agg(*totals, F.collect_set("code").alias("codes"))
    )
    most_often = F.struct(-(F.col("departures") + F.col("arrivals")), "id")
    airports = by_id.groupBy("airport").agg(
        F.min_by("id", F.when(F.col("id").isNotNull(), most_often)).alias("airportId"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("spellings"),
        *totals,
    )
    shared = airports.groupBy("airportId").agg((F.count("*") > 1).alias("idShared"))
    return airports.join(shared, "airportId", "left").select(
        "airport", "airportId", F.coalesce("idShared", F.lit(False)).alias("idShared"),
        "spellings", "departures", "arrivals",
    )


def importance(routes: DataFrame, run_dir: str, follow: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``airport, importance``: the share of an endless traveller's moves that end at each airport.

    With probability ``follow`` the traveller takes one of the routes that leave the airport, else,
    and where none leaves, goes to any airport at all. Rounds end when all scores together change by
    ``tolerance`` at most. Repeated routes are counted once at the start, and every round is written,
    so a lost executor repeats one round and not all of them.
    """
    spark = routes.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")

    codes = routes.select(F.col("sourceAirport").alias("source"), F.col("destinationAirport").alias("airport"))
    counts = written(codes.groupBy("source", "airport").agg(F.count("*").alias("routes")), "counts")
    pairs = counts.dropna()
    leaving = pairs.groupBy("source").agg(F.sum("routes").alias("all"))
    links = written(pairs.join(leaving, "source").select("source", "airport", (F.col("routes") / F.col("all")).alias("share")), "links")
    listed = counts.select(F.explode(F.array("source", "airport")).alias("airport")).dropna().distinct()
    onward = leaving.select(F.col("source").alias("airport"), F.lit(True).alias("leaves"))
    airports = written(listed.join(onward, "airport", "left"), "airports")
    number = airports.count()
    scores = airports.select("airport", "leaves", F.lit(1 / max(number, 1)).alias("importance"))
    change, turn = 1.0, 0
    while number and change > tolerance:
        turn += 1
        followed = follow * (scores.where("leaves").agg(F.sum("importance")).first()[0] or 0.0)
        arrived = (
            links.join(scores.select(F.col("airport").alias("source"), "importance"), "source")
            .groupBy("airport")
            .agg(F.sum(F.col("importance") * F.col("share")).alias("_arrived"))
        )
        score = F.coalesce("_arrived", F.lit(0.0)) * follow + (1 - followed) / number
        now = scores.join(arrived, "airport", "left").select(
            "airport", "leaves", score.alias("importance"), F.abs(score - F.col("importance")).alias("change")
        )
        scores = written(now, f"turn={turn}")
        change = scores.agg(F.sum("change")).first()[0]
    return scores.select("airport", "importance")


def airport_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory of all airports that ``flight_routes`` names, however their codes are spelled."""
    return directory(read_table(spark, tables_dir, "flight_routes"))


def airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport code of ``flight_routes`` with its importance in the route network."""
    return importance(read_table(spark, tables_dir, "flight_routes"), new_run_dir(spark, "airport-importance"))
