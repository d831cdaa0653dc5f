"""The fewest flights from the busiest airports to every other one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.operators.counting import count_by_key
from routerank.operators.ranking import top_n
from routerank.schemas import COUNT_COLUMN
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

# Fewest flights from the ten busiest source codes, by a recursive walk of up to twelve
# flights over different airport pairs.
FEWEST_FLIGHTS_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT sourceAirport AS a, destinationAirport AS b FROM flight_routes
  WHERE sourceAirport IS NOT NULL AND destinationAirport IS NOT NULL
), airports AS (
  SELECT sourceAirport AS airport FROM flight_routes WHERE sourceAirport IS NOT NULL
  UNION SELECT destinationAirport FROM flight_routes WHERE destinationAirport IS NOT NULL
), origins AS (
  SELECT sourceAirport AS origin FROM flight_routes
  WHERE sourceAirport IS NOT NULL AND destinationAirport IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), walk AS (
  SELECT origin, origin AS airport, 0 AS flights FROM origins
  UNION
  SELECT w.origin, l.b, w.flights + 1 FROM walk w JOIN legs l ON l.a = w.airport WHERE w.flights < 12
), nearest AS (
  SELECT origin, airport, min(flights) AS flights FROM walk GROUP BY 1, 2
)
SELECT o.origin, p.airport, n.flights,
       (SELECT min(m.airport) FROM nearest m JOIN legs l ON l.a = m.airport
        WHERE m.origin = o.origin AND m.flights = n.flights - 1 AND l.b = p.airport) AS lastBoarding
FROM origins o JOIN airports p ON p.airport <> o.origin
LEFT JOIN nearest n ON n.origin = o.origin AND n.airport = p.airport
"""


def _written(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    path = f"{run_dir}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fewest_flights(legs: DataFrame, origins: DataFrame, run_dir: str) -> DataFrame:
    """``origin, airport, flights, lastBoarding`` for every airport that flights lead to.

    ``legs`` has ``sourceAirport, destinationAirport`` and ``origins`` has ``origin``. Each round goes
    one flight further from the airports that the last one reached first, and ends when it reaches
    none. Every round is written, so a lost executor repeats one round and not all of them.
    """
    pairs = legs.dropna().where("sourceAirport != destinationAirport").distinct()
    pairs = _written(pairs.select("sourceAirport", "destinationAirport"), run_dir, "legs")
    here = F.col("origin")
    start = origins.select(here, here.alias("airport"), F.lit(0).alias("flights"), F.lit(None).cast("string").alias("lastBoarding"))
    reached = frontier = _written(start, run_dir, "flights=0")
    flights = 0
    while not frontier.isEmpty():
        flights += 1
        onward = (
            frontier.join(pairs, F.col("airport") == F.col("sourceAirport"))
            .groupBy("origin", F.col("destinationAirport").alias("airport"))
            .agg(F.lit(flights).alias("flights"), F.min("sourceAirport").alias("lastBoarding"))
        )
        new = onward.join(reached.select("origin", "airport"), ["origin", "airport"], "left_anti")
        frontier = _written(new, run_dir, f"flights={flights}")
        reached = reached.union(frontier)
    return reached.where("flights > 0")


def fewest_flights_from_top_sources(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """From each of the N busiest source codes, the fewest flights to every other airport.

    Airports that no flights lead to have NULLs.
    """
    routes = read_table(spark, tables_dir, "flight_routes").select("sourceAirport", "destinationAirport")
    counts = count_by_key(routes.dropna(), ["sourceAirport"])
    busiest = top_n(counts, n, ["sourceAirport"], COUNT_COLUMN).select(F.col("sourceAirport").alias("origin"))
    run_dir = new_run_dir(spark, "fewest-flights")
    origins = _written(busiest, run_dir, "origins")
    found = fewest_flights(routes, origins, run_dir)
    airports = routes.select(F.explode(F.array("sourceAirport", "destinationAirport")).alias("airport")).dropna().distinct()
    # The N origins are listed beside every airport.
    listed = F.explode(F.lit([row.origin for row in origins.collect()]).cast("array<string>"))
    wanted = airports.select(listed.alias("origin"), "airport").where("origin != airport")
    return wanted.join(found, ["origin", "airport"], "left")
