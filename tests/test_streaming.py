import datetime as dt
from collections import Counter
import os

import pytest
from pyspark.errors import StreamingQueryException

from routerank.schemas import ROUTE_FIELDS, TIMED_ROUTE_SCHEMA, WINDOWED_COUNT_SCHEMA
from routerank.sources.csv_files import read_csv_typed
from routerank.streaming.intake import start_intake_audit
from routerank.streaming.runner import run_to_end
from routerank.streaming.snapshot import start_snapshot_job
from routerank.streaming.window_log import (
    WindowLogOutputs,
    compact_window_log,
    final_window_counts,
    read_batch_folders,
    read_log_lines,
    start_window_log_job,
    write_window_batch,
)

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
HEADER = ",".join(ROUTE_FIELDS) + ",eventTs"


def _line(code, ident, ts):
    stamp = "" if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return f"ZZ,1,{code},{ident},DST,2,,0,E1,{stamp}"


def _stage(folder, index, rows, header=HEADER):
    """Write one made-up landing file whose modification time orders it after the previous ones."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"routes-{index:02d}.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "\n")
        for row in rows:
            out.write(_line(*row) + "\n")
    os.utime(path, (1_700_000_000 + index * 100, 1_700_000_000 + index * 100))


def _run_log(spark, tmp_path, n=1, **kw):
    outputs = WindowLogOutputs(
        log_dir=str(tmp_path / "log"), lines_dir=str(tmp_path / "lines"), changes_dir=str(tmp_path / "changes")
    )
    params = dict(window="10 seconds", slide="10 seconds", watermark="1 second")
    params.update(kw)
    query = start_window_log_job(
        spark, str(tmp_path / "landing"), str(tmp_path / "cp"), outputs, n=n, time_col="eventTs",
        schema=TIMED_ROUTE_SCHEMA, max_files_per_trigger=1, trigger_seconds=None, **params,
    )
    run_to_end(query)
    return outputs


def test_update_log_lists_only_changed_groups_and_compaction_recovers_the_leader(spark, tmp_path):
    at = T0 + dt.timedelta(seconds=1)
    _stage(str(tmp_path / "landing"), 0, [("A", "1", at)] * 3 + [("B", "2", at)])
    _stage(str(tmp_path / "landing"), 1, [("B", "2", at)])
    outputs = _run_log(spark, tmp_path, n=1)
    log = read_batch_folders(spark, outputs.log_dir)
    got = sorted((r.batchId, r.sourceAirport, r.countRoutes) for r in log.collect())
    assert got == [(0, "A", 3), (1, "B", 2)]
    best = [(r.sourceAirport, r.countRoutes) for r in compact_window_log(log, 1).collect()]
    assert best == [("A", 3)]
    lines = sorted((r.batchId, r.line) for r in read_log_lines(spark, outputs.lines_dir).collect())
    assert lines == [(0, "2024-01-01 00:00:00,2024-01-01 00:00:10,1,A,3"), (1, "2024-01-01 00:00:00,2024-01-01 00:00:10,2,B,2")]


def test_late_rows_are_discarded_after_two_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _stage(landing, 0, [("A", "1", T0 + dt.timedelta(seconds=1))])
    _stage(landing, 1, [("A", "1", T0 + dt.timedelta(seconds=100))])
    # Batch 2 sees a watermark from batch 0 only (1 s - 1 s): the 0-10 s window is still open.
    _stage(landing, 2, [("A", "1", T0 + dt.timedelta(seconds=2))])
    # Batch 3's watermark comes from batches 0-1 (100 s - 1 s): the 0-10 s window has closed.
    _stage(landing, 3, [("A", "1", T0 + dt.timedelta(seconds=3)), ("A", "1", T0 + dt.timedelta(seconds=101))])
    outputs = _run_log(spark, tmp_path, n=5)
    final = {r.windowStart: r.countRoutes for r in final_window_counts(read_batch_folders(spark, outputs.changes_dir)).collect()}
    assert final == {T0: 2, T0 + dt.timedelta(seconds=100): 2}
    batches = sorted({r.batchId for r in read_batch_folders(spark, outputs.changes_dir).collect()})
    assert batches == [0, 1, 2, 3]


def test_restart_resumes_with_the_next_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    at = T0 + dt.timedelta(seconds=1)
    _stage(landing, 0, [("A", "1", at)])
    _stage(landing, 1, [("A", "1", at), ("B", "2", at)])
    _run_log(spark, tmp_path, n=5)
    _stage(landing, 2, [("A", "1", at)])
    outputs = _run_log(spark, tmp_path, n=5)
    got = sorted((r.batchId, r.sourceAirport, r.countRoutes) for r in read_batch_folders(spark, outputs.log_dir).collect())
    assert got == [(0, "A", 1), (1, "A", 2), (1, "B", 1), (2, "A", 3)]


def test_a_retried_batch_replaces_its_own_output(spark, tmp_path):
    batch = spark.createDataFrame(
        [("A", "1", T0, T0 + dt.timedelta(seconds=10), 4)],
        "sourceAirport string, sourceAirportId string, windowStart timestamp, windowEnd timestamp, countRoutes long",
    )
    outputs = WindowLogOutputs(log_dir=str(tmp_path / "log"), lines_dir=str(tmp_path / "lines"))
    write_window_batch(batch, 7, 10, outputs)
    write_window_batch(batch, 7, 10, outputs)
    assert read_batch_folders(spark, outputs.log_dir).count() == 1
    assert read_log_lines(spark, outputs.lines_dir).count() == 1


def test_reordered_header_fails_the_stream(spark, tmp_path):
    landing = str(tmp_path / "landing")
    names = list(ROUTE_FIELDS)
    names[2], names[3] = names[3], names[2]
    _stage(landing, 0, [("A", "1", T0)], header=",".join(names) + ",eventTs")
    with pytest.raises(StreamingQueryException):
        _run_log(spark, tmp_path)


def test_snapshot_keeps_first_rows_by_window_then_rank(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _stage(landing, 0, [("A", "1", T0)] + [("B", "2", T0)] * 2 + [("C", "3", T0 + dt.timedelta(hours=2))] * 5)
    snapshot = str(tmp_path / "snapshot")
    query = start_snapshot_job(
        spark, landing, snapshot, str(tmp_path / "cp"), n=2, time_col="eventTs", schema=TIMED_ROUTE_SCHEMA
    )
    run_to_end(query)
    got = [(r.sourceAirport, r.countRoutes) for r in read_csv_typed(spark, snapshot, WINDOWED_COUNT_SCHEMA).collect()]
    assert sorted(got) == [("A", 1), ("B", 2)]


def test_snapshot_on_arrival_stamp_ranks_the_whole_input(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _stage(landing, 0, [("A", "1", T0)] * 2)
    _stage(landing, 1, [("B", "2", T0)] * 3)
    snapshot = str(tmp_path / "snapshot")
    run_to_end(start_snapshot_job(spark, landing, snapshot, str(tmp_path / "cp"), n=10, schema=TIMED_ROUTE_SCHEMA))
    rows = read_csv_typed(spark, snapshot, WINDOWED_COUNT_SCHEMA).collect()
    assert sorted((r.sourceAirport, r.countRoutes) for r in rows) == [("A", 2), ("B", 3)]
    assert len({(r.windowStart, r.windowEnd) for r in rows}) == 1
    assert rows[0].windowEnd - rows[0].windowStart == dt.timedelta(hours=2)


def test_intake_audit_reads_one_file_per_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i in range(3):
        _stage(landing, i, [("A", "1", T0)] * (i + 1) + [("A", "1", None)])
    audit = str(tmp_path / "audit")
    run_to_end(
        start_intake_audit(
            spark, landing, str(tmp_path / "cp"), audit, schema=TIMED_ROUTE_SCHEMA, time_col="eventTs",
            window="10 seconds", slide="5 seconds",
        )
    )
    got = sorted((r.batchId, r.fileName, r.rowsRead, r.windowContributions) for r in read_batch_folders(spark, audit).collect())
    assert got == [(0, "routes-00.csv", 2, 2), (1, "routes-01.csv", 3, 4), (2, "routes-02.csv", 4, 6)]


def test_snapshot_of_a_small_sample_ranks_the_busiest(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up sources for the test.
    _stage(landing, 0, [("QBB", "61", T0)] * 4 + [("QAA", "60", T0)] * 6 + [("QCC", None, T0)])
    snapshot = str(tmp_path / "snapshot")
    run_to_end(start_snapshot_job(spark, landing, snapshot, str(tmp_path / "cp"), n=2, schema=TIMED_ROUTE_SCHEMA))
    got = sorted((r.sourceAirport, r.countRoutes) for r in read_csv_typed(spark, snapshot, WINDOWED_COUNT_SCHEMA).collect())
    assert got == [("QAA", 6), ("QBB", 4)]


def test_complete_mode_ranks_every_window_after_each_file(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up sources for the test: one row every 4 seconds, two per file.
    codes = ["QAA", "QBB", "QAA", "QAA", "QBB", "QCC"]
    for index in range(3):
        rows = [(codes[i], "60", T0 + dt.timedelta(seconds=4 * i)) for i in (2 * index, 2 * index + 1)]
        _stage(landing, index, rows)
    outputs = WindowLogOutputs(log_dir=str(tmp_path / "log"))
    query = start_window_log_job(
        spark, landing, str(tmp_path / "cp"), outputs, n=1, time_col="eventTs", schema=TIMED_ROUTE_SCHEMA,
        window="12 seconds", slide="12 seconds", watermark="1 second", output_mode="complete",
        trigger_seconds=None,
    )
    run_to_end(query)
    log = read_batch_folders(spark, outputs.log_dir).collect()
    first = min(r.windowStart for r in log)
    seconds = {r.windowStart: int((r.windowStart - first).total_seconds()) for r in log}
    want = []
    for batch in range(3):
        counts = Counter()
        for i, code in enumerate(codes[: 2 * batch + 2]):
            at = T0 + dt.timedelta(seconds=4 * i)
            counts[int((at - first).total_seconds()) // 12 * 12, code] += 1
        for start in sorted({s for s, _ in counts}):
            code, n = min(((c, n) for (s, c), n in counts.items() if s == start), key=lambda x: (-x[1], x[0]))
            want.append((batch, start, code, n))
    assert sorted((r.batchId, seconds[r.windowStart], r.sourceAirport, r.countRoutes) for r in log) == want


@pytest.mark.parametrize("swap", [{"airline": "carrier"}, {"destinationAirport": "equipment", "equipment": "destinationAirport"}])
def test_wrong_headers_of_unread_columns_fail_the_stream(spark, tmp_path, swap):
    landing = tmp_path / "landing"
    _stage(str(landing), 0, [("QAA", "60", T0)])
    (path,) = landing.glob("*.csv")
    header, rest = path.read_text().split("\n", 1)
    path.write_text(",".join(swap.get(c, c) for c in header.split(",")) + "\n" + rest)
    for crc in landing.glob(".*.crc"):
        crc.unlink()
    with pytest.raises(Exception, match="(?i)header"):
        run_to_end(start_snapshot_job(spark, str(landing), str(tmp_path / "s"), str(tmp_path / "cp"), schema=TIMED_ROUTE_SCHEMA))


def test_a_mistyped_output_path_is_an_error(spark, tmp_path):
    from routerank.streaming.snapshot import read_snapshot
    from routerank.streaming.window_log import LOG_SCHEMA

    for read in (lambda p: read_batch_folders(spark, p, LOG_SCHEMA), lambda p: read_log_lines(spark, p), lambda p: read_snapshot(spark, p)):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            read(str(tmp_path / "no-such-folder")).count()


def test_kept_contributions_are_the_growth_of_running_totals(spark):
    from routerank.streaming.window_log import kept_contributions

    w0, w1 = T0, T0 + dt.timedelta(seconds=10)
    changes = spark.createDataFrame(
        [
            (0, "A", "1", w0, w1, 3), (0, "B", None, w0, w1, 1),
            (1, "B", None, w0, w1, 4), (1, "A", "1", w1, w1 + dt.timedelta(seconds=10), 2),
            (3, "A", "1", w0, w1, 5),
        ],
        "batchId long, sourceAirport string, sourceAirportId string, windowStart timestamp, windowEnd timestamp, countRoutes long",
    )
    got = {r.batchId: r.keptContributions for r in kept_contributions(changes).collect()}
    assert got == {0: 4, 1: 5, 3: 2}


def test_zone_less_times_are_read_as_utc(spark):
    from routerank.functions.timestamps import with_zoned_time

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 5),)], "eventTs timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = with_zoned_time(df, "eventTs").selectExpr("unix_micros(eventTs) AS us", "typeof(eventTs) AS t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.t == "timestamp"
    assert row.us == 1_704_067_205_000_000


def test_a_stream_with_no_files_reads_back_as_empty(spark, tmp_path):
    from routerank.streaming.window_log import LOG_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    outputs = _run_log(spark, tmp_path)
    log = read_batch_folders(spark, outputs.log_dir, LOG_SCHEMA)
    assert log.count() == 0 and "batchId" in log.columns
    assert read_log_lines(spark, outputs.lines_dir).count() == 0
    with pytest.raises(Exception):
        read_batch_folders(spark, outputs.log_dir).count()


def test_a_snapshot_with_no_files_reads_back_as_empty(spark, tmp_path):
    from routerank.streaming.snapshot import read_snapshot

    landing = tmp_path / "landing"
    landing.mkdir()
    snapshot = str(tmp_path / "snapshot")
    run_to_end(start_snapshot_job(spark, str(landing), snapshot, str(tmp_path / "cp"), schema=TIMED_ROUTE_SCHEMA))
    assert read_snapshot(spark, snapshot).count() == 0


def test_late_contributions_and_file_numbers_from_the_audit(spark):
    from routerank.streaming.intake import intake_by_file_number, late_contributions

    audit = spark.createDataFrame(
        [(0, "a.csv", 3, 6), (1, "b.csv", 2, 4), (2, "c.csv", 1, 2)],
        "batchId long, fileName string, rowsRead long, windowContributions long",
    )
    kept = spark.createDataFrame([(0, 6), (1, 3)], "batchId long, keptContributions long")
    got = sorted(tuple(r) for r in late_contributions(audit, kept).collect())
    assert got == [(0, 0, 6), (1, 1, 3), (2, 2, 0)]
    manifest = spark.createDataFrame([(0, "a.csv"), (1, "b.csv"), (2, "c.csv")], "fileNo int, fileName string")
    assert sorted(tuple(r) for r in intake_by_file_number(audit, manifest).collect()) == [(0, 0, 3), (1, 1, 2), (2, 2, 1)]
