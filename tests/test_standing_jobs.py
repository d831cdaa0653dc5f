"""Standing stream jobs over made-up landing files: restarts, retried batches and exact limits."""

import datetime as dt
import os

from routerank.schemas import ROUTE_FIELDS, TIMED_ROUTE_SCHEMA
from routerank.streaming.batch_memory import BatchMemory
from routerank.streaming.live_ranking import LIVE_RANKING_SCHEMA, rank_with_previous, start_live_ranking_job
from routerank.streaming.round_trips import ROUND_TRIP_SCHEMA, start_round_trip_report
from routerank.streaming.runner import run_to_end
from routerank.streaming.silence import ALERT_SCHEMA, start_silence_watch
from routerank.streaming.window_log import read_batch_folders

T0 = dt.datetime(2024, 1, 1)
DRAIN = {"trigger_seconds": None, "state_partitions": 2}


def _land(tmp_path, index, rows):
    """One made-up landing file; ``rows`` hold source, destination, hours since T0 and airline."""
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    lines = [",".join((*ROUTE_FIELDS, "eventTs"))]
    for source, destination, hours, airline in rows:
        stamp = "" if hours is None else (T0 + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        lines.append(f"{airline},1,{source},1,{destination},2,,0,E1,{stamp}")
    path = folder / f"routes-{index:02d}.csv"
    path.write_text("\n".join(lines) + "\n")
    os.utime(path, (1_700_000_000 + index * 100,) * 2)


def _read(spark, folder, schema):
    return {(row.batchId, *[row[c] for c in schema.names]) for row in read_batch_folders(spark, str(folder), schema).collect()}


def test_live_ranking_keeps_places_across_a_restart(spark, tmp_path):
    def run():
        run_to_end(start_live_ranking_job(
            spark, str(tmp_path / "landing"), str(tmp_path / "ranking"), str(tmp_path / "memory"),
            str(tmp_path / "checkpoint"), n=2, schema=TIMED_ROUTE_SCHEMA, **DRAIN,
        ))

    _land(tmp_path, 0, [("A", "X", 1, "Q")] * 3 + [("B", "X", None, "Q")] * 2 + [("C", "", 1, "Q")] * 2)
    run()
    _land(tmp_path, 1, [("C", "X", 1, "Q")] * 4)
    _land(tmp_path, 2, [("D", "X", 1, "Q")] * 9)
    run()
    assert _read(spark, tmp_path / "ranking", LIVE_RANKING_SCHEMA) == {
        (0, "A", "1", 3, 1, None), (0, "B", "1", 2, 2, None),  # B and C tie
        (1, "C", "1", 6, 1, 3), (1, "A", "1", 3, 2, 1),
        (2, "D", "1", 9, 1, None), (2, "C", "1", 6, 2, 1),
    }


def test_a_retried_batch_finds_the_batch_before(spark, tmp_path):
    memory = BatchMemory(str(tmp_path / "memory"))
    schema = "sourceAirport string, sourceAirportId string, countRoutes long"
    tables = [
        spark.createDataFrame(rows, schema)
        for rows in ([("A", None, 2), (None, None, 2), ("B", "1", 1)], [("A", None, 2), (None, None, 2), ("B", "1", 5)])
    ]
    memory.keep(tables[0], 0)
    for _ in range(2):
        kept = memory.keep(tables[1], 1)
        ranking = rank_with_previous(kept, memory.earlier(kept, 1), 3).collect()
        assert {tuple(row) for row in ranking} == {("B", "1", 5, 1, 3), (None, None, 2, 2, 1), ("A", None, 2, 3, 2)}


def test_one_alert_per_silence(spark, tmp_path):
    def run():
        run_to_end(start_silence_watch(
            spark, str(tmp_path / "landing"), str(tmp_path / "alerts"), str(tmp_path / "memory"), str(tmp_path / "checkpoint"), **DRAIN,
        ))

    _land(tmp_path, 0, [("A", "X", 0, "Q"), ("B", "X", 72, "Q"), ("N", "X", None, "Q")])  # exactly three days
    _land(tmp_path, 1, [("B", "X", 73, "Q"), ("A", "X", -5, "Q")])  # A is silent; its late row changes nothing
    run()
    _land(tmp_path, 2, [("B", "X", 80, "Q")])  # still the same silence
    _land(tmp_path, 3, [("A", "X", 81, "Q")])  # A is back
    _land(tmp_path, 4, [("B", "X", 200, "Q")])  # A falls silent again
    run()
    assert _read(spark, tmp_path / "alerts", ALERT_SCHEMA) == {
        (1, "A", "1", T0), (4, "A", "1", T0 + dt.timedelta(hours=81)),
    }


def test_round_trips_within_the_limit(spark, tmp_path):
    _land(tmp_path, 0, [("A", "B", 0, "Q"), ("A", "B", 0, "Q"), ("C", "D", 1, "Q"), ("E", "F", 1, "Q")])
    _land(tmp_path, 1, [
        ("B", "A", 12, "Q"),  # exactly twelve hours, with both copies
        ("D", "C", 14, "Q"),  # too late
        ("F", "E", 2, "R"),  # another airline
        ("F", "E", 1, "Q"),  # the same time
        ("G", "H", 30, "Q"),
    ])
    _land(tmp_path, 2, [("H", "G", 29, "Q")])  # delivered later, recorded earlier
    _land(tmp_path, 3, [("H", "G", 28, "Q")])  # behind the watermark by now
    run_to_end(start_round_trip_report(
        spark, str(tmp_path / "landing"), str(tmp_path / "report"), str(tmp_path / "checkpoint"), **DRAIN,
    ))
    rows = read_batch_folders(spark, str(tmp_path / "report"), ROUND_TRIP_SCHEMA).collect()
    hours = [(r.sourceAirport, r.outboundTs - T0, r.returnTs - T0) for r in rows]
    hour = dt.timedelta(hours=1)
    assert sorted(hours) == [("A", 0 * hour, 12 * hour)] * 2 + [("H", 29 * hour, 30 * hour)]


def test_round_trips_wait_as_tables_and_survive_a_restart(spark, tmp_path):
    def run():
        query = start_round_trip_report(
            spark, str(tmp_path / "landing"), str(tmp_path / "report"), str(tmp_path / "checkpoint"), **DRAIN,
        )
        run_to_end(query)
        assert not query.lastProgress["stateOperators"]  # no store that is asked row by row

    _land(tmp_path, 0, [("A", "B", 0, "Q"), ("C", "D", 40, "Q"), ("E", "F", None, "Q")])
    _land(tmp_path, 1, [("X", "Y", 41, "Q")])
    run()
    _land(tmp_path, 2, [("D", "C", 45, "Q"), ("B", "A", 5, "Q")])  # the second is behind the watermark
    _land(tmp_path, 3, [("C", "D", 50, "Q")])  # pairs with the batch before, not with its own direction
    run()
    rows = read_batch_folders(spark, str(tmp_path / "report"), ROUND_TRIP_SCHEMA).collect()
    hours = sorted((r.batchId, r.sourceAirport, (r.outboundTs - T0) // dt.timedelta(hours=1)) for r in rows)
    assert hours == [(2, "C", 40), (3, "D", 45)]
    waiting = spark.read.parquet(str(tmp_path / "checkpoint" / "memory" / "open" / "odd"))
    assert {(r.sourceAirport, r.eventTs - T0) for r in waiting.collect()} == {
        (a, dt.timedelta(hours=h)) for a, h in [("C", 40), ("X", 41), ("D", 45), ("C", 50)]
    }
