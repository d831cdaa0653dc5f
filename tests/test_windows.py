import datetime as dt

from routerank.operators.counting import windowed_counts

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _timed(spark, rows):
    return spark.createDataFrame(rows, "sourceAirport string, sourceAirportId string, eventTs timestamp")


def test_row_on_a_window_end_belongs_to_the_next_windows(spark):
    df = _timed(spark, [("A", "1", T0 + dt.timedelta(seconds=10)), ("A", "1", None)])
    got = sorted((r.windowStart, r.windowEnd, r.countRoutes) for r in windowed_counts(df, "eventTs", "10 seconds", "5 seconds").collect())
    assert got == [
        (T0 + dt.timedelta(seconds=5), T0 + dt.timedelta(seconds=15), 1),
        (T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20), 1),
    ]


def test_tumbling_windows_are_epoch_aligned(spark):
    df = _timed(spark, [("A", "1", T0 + dt.timedelta(minutes=119, seconds=59)), ("A", "1", T0 + dt.timedelta(minutes=120)), ("B", None, T0)])
    got = sorted((r.sourceAirport, r.windowStart, r.countRoutes) for r in windowed_counts(df, "eventTs", "120 minutes").collect())
    assert got == [("A", T0, 1), ("A", T0 + dt.timedelta(hours=2), 1), ("B", T0, 1)]
