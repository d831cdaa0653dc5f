"""Plans over small route tables, with results worked out by hand or by brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from routerank.plans import connections
from routerank.plans.activity import bursts, daily_destination_sketches, destinations_in_range
from routerank.plans.return_routes import with_return_route
from routerank.plans.route_report import report_by_level
from routerank.plans.shortest_trips import fewest_flights
from tests.conftest import as_multiset

T0 = dt.datetime(2024, 1, 1)
ARRIVALS = "airline string, sourceAirport string, sourceAirportId string, destinationAirport string, eventTs timestamp"


def _at(**ago):
    return T0 + dt.timedelta(**ago)


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, ARRIVALS)


def test_a_gap_of_exactly_the_limit_keeps_a_burst_together(spark):
    times = [_at(minutes=10), _at(minutes=130), _at(minutes=250, microseconds=1), _at(minutes=250, microseconds=1), None]
    rows = [("X", "A", None, "B", t) for t in times] + [("X", None, "1", "B", _at(days=3))]
    found = {tuple(row) for row in bursts(_arrivals(spark, rows)).collect()}
    assert found == {
        ("A", None, times[0], times[1], 2),
        ("A", None, times[2], times[2], 2),
        (None, "1", _at(days=3), _at(days=3), 1),
    }


def test_return_route_is_the_latest_strictly_earlier_one(spark):
    rows = [
        ("Q", "B", "2", "A", _at(hours=1)),
        ("P", "B", "3", "A", _at(hours=1)),  # same time: the first airline by code point
        (None, "B", "2", "A", _at(hours=2)),  # no airline, but the latest before hour 3
        ("X", "A", "1", "B", _at(hours=1)),  # equal is not earlier
        ("X", "A", "1", "B", _at(hours=1, microseconds=1)),
        ("X", "A", "1", "B", _at(hours=3)),
        ("X", "A", "1", "B", _at(days=4)),  # found days before
        ("X", "A", "1", "B", _at(days=4)),  # repeated
        ("X", "A", "1", "B", None),
        ("X", None, "1", "B", _at(days=4)),
        ("X", "C", "1", "C", _at(hours=5)),  # its own reverse
        ("Y", "C", "1", "C", _at(hours=6)),
    ]
    found = as_multiset((r.airline, r.sourceAirport, r.eventTs, r.returnAirline, r.returnTs) for r in with_return_route(_arrivals(spark, rows)).collect())
    assert found == as_multiset([
        ("Q", "B", _at(hours=1), None, None),
        ("P", "B", _at(hours=1), None, None),
        (None, "B", _at(hours=2), "X", _at(hours=1, microseconds=1)),
        ("X", "A", _at(hours=1), None, None),
        ("X", "A", _at(hours=1, microseconds=1), "P", _at(hours=1)),
        ("X", "A", _at(hours=3), None, _at(hours=2)),
        ("X", "A", _at(days=4), None, _at(hours=2)),
        ("X", "A", _at(days=4), None, _at(hours=2)),
        ("X", "A", None, None, None),
        ("X", None, _at(days=4), None, None),
        ("X", "C", _at(hours=5), None, None),
        ("Y", "C", _at(hours=6), "X", _at(hours=5)),
    ])


@pytest.mark.parametrize("seed", [1, 2])
def test_fewest_flights_equal_a_breadth_first_search(spark, tmp_path, seed):
    rng = random.Random(seed)
    legs = {(f"P{i}", f"P{i + 1}") for i in range(15)}  # a long chain
    legs |= {(f"N{rng.randrange(20)}", f"N{rng.randrange(20)}") for _ in range(35)} | {("P3", "N0"), ("N0", "N0")}
    expected = {}
    for origin in ("P0", "N0", "N1"):
        depth, last, frontier = {origin: 0}, {}, [origin]
        while frontier:
            onward = sorted({b for a, b in legs if a in frontier} - depth.keys())
            last |= {b: min(a for a, c in legs if c == b and a in frontier) for b in onward}
            depth |= {b: depth[frontier[0]] + 1 for b in onward}
            frontier = onward
        expected |= {(origin, b): (depth[b], last[b]) for b in last}
    rows = [*legs, *list(legs)[:5], (None, "P1"), ("P1", None)]
    found = fewest_flights(
        spark.createDataFrame(rows, "sourceAirport string, destinationAirport string"),
        spark.createDataFrame([("P0",), ("N0",), ("N1",)], "origin string"),
        f"{tmp_path}/run",
    ).collect()
    assert {(r.origin, r.airport): (r.flights, r.lastBoarding) for r in found} == expected
    assert len(found) == len(expected)


def test_report_tells_a_missing_value_from_a_total(spark):
    rows = [("X", "A", "1", "B"), ("X", "A", "1", "B"), (None, "A", "1", "C"), (None, None, None, None)]
    routes = spark.createDataFrame(rows, "airline string, sourceAirport string, sourceAirportId string, destinationAirport string")
    assert as_multiset(report_by_level(routes).collect()) == as_multiset([
        ("airline_source", "X", "A", "1", 2, 1),
        ("airline_source", None, "A", "1", 1, 1),
        ("airline_source", None, None, None, 1, 0),
        ("airline", "X", None, None, 2, 1),
        ("airline", None, None, None, 2, 1),
        ("source", None, "A", "1", 3, 2),
        ("source", None, None, None, 1, 0),
        ("all", None, None, None, 4, 2),
    ])


def test_many_destinations_are_estimated_within_ten_percent(spark):
    ids = spark.range(40_000)
    arrivals = ids.select(
        F.lit("A").alias("sourceAirport"), F.lit(None).cast("string").alias("sourceAirportId"),
        F.concat(F.lit("D"), F.col("id") % 10_000).alias("destinationAirport"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3 * 86_400).alias("eventTs"),
    )
    sketches = daily_destination_sketches(arrivals)
    assert sketches.select(F.max(F.length("destinations"))).first()[0] < 5_000
    found = [row.distinctDestinations for row in destinations_in_range(sketches, 2).orderBy("lastDay").collect()]
    assert found == [pytest.approx(10_000, rel=0.1)] * 3
    with pytest.raises(ValueError):
        destinations_in_range(sketches, 0)


def test_destinations_with_one_change_are_counted_without_listing_the_trips(spark):
    names = [f"P{i}" for i in range(20)]
    rows = [(a, "1", b) for a in names for b in names] + [
        ("X", "1", "P0"), ("X", "2", "X"), (None, None, "P1"), (None, "9", None), ("P3", "1", "Q"), ("P3", "1", "Q"),
    ]
    routes = spark.createDataFrame(rows, "sourceAirport string, sourceAirportId string, destinationAirport string")
    reached = connections.reachable_destinations(routes, block_bits=8)  # several blocks for few airports
    found = {tuple(row) for row in reached.collect()}
    assert found == {(a, "1", 20 if a == "P3" else 19, 20) for a in names} | {
        ("X", "1", 1, 20), ("X", "2", 0, 0), (None, None, 1, 20), (None, "9", 0, 0),
    }
    plan = connections.reachable_destinations(routes)._jdf.queryExecution().optimizedPlan().toString()
    assert "= change#" not in plan  # no join of routes with the routes that follow them
    nowhere = spark.createDataFrame([("X", "1", None)], routes.schema)
    assert [tuple(row) for row in connections.reachable_destinations(nowhere).collect()] == [("X", "1", 0, 0)]
