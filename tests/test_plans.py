"""The physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import re

from routerank.operators.counting import windowed_counts
from routerank.operators.ranking import number_rows, top_n_per_group
from routerank.schemas import SOURCE_KEY


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _timed_table(spark, tmp_path):
    path = str(tmp_path / "timed")
    rows = [("A", "1", dt.datetime(2024, 1, 1, h), "x", "y") for h in range(24)] + [("B", "2", None, "x", "y")]
    spark.createDataFrame(
        rows, "sourceAirport string, sourceAirportId string, eventTs timestamp, airline string, equipment string"
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_per_window_top_n_limits_rows_before_the_shuffle(spark, tmp_path, capsys):
    counts = windowed_counts(_timed_table(spark, tmp_path), "eventTs", "1 day", "12 hours")
    plan = _plan(top_n_per_group(counts, 10, ["windowStart", "windowEnd"]), capsys)
    assert "Partial" in plan and "Final" in plan
    tree = plan.split("\n\n")[0]
    steps = re.findall(r"(WindowGroupLimit|Exchange)", tree)
    # Top-down: the final limit, the shuffle by window, then the partial limit below it.
    assert steps[:3] == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_window_counts_push_the_time_filter_and_prune_columns(spark, tmp_path, capsys):
    plan = _plan(windowed_counts(_timed_table(spark, tmp_path), "eventTs", "120 minutes"), capsys)
    assert "IsNotNull(eventTs)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "airline" not in read_schema and "equipment" not in read_schema


def test_full_ranking_broadcasts_only_partition_offsets(spark, capsys):
    df = spark.createDataFrame([(f"S{i}", str(i), i % 7) for i in range(50)], "sourceAirport string, sourceAirportId string, countRoutes long")
    plan = _plan(number_rows(df.repartition(5), SOURCE_KEY, "countRoutes", "rank"), capsys)
    assert "BroadcastExchange" in plan
    assert "Window" in plan
    # The only window runs over the per-partition sizes, after an aggregate, never over the keys.
    assert "SinglePartition" in plan


def test_counts_pre_aggregate_before_the_shuffle_even_with_a_hub_key(spark, capsys):
    from routerank.operators.counting import count_by_key, count_distinct_by_key
    from tests.conftest import route, routes_df

    # A made-up table in which one hub key holds a third of the rows.
    rows = [route("A", "1", "HUB", "1", f"D{i % 5}", "1") for i in range(100)] + [
        route("A", "1", f"S{i}", str(i), "X", "1") for i in range(200)
    ]
    df = routes_df(spark, rows).repartition(4)
    for query in (count_by_key(df), count_distinct_by_key(df, SOURCE_KEY, "destinationAirport", "n")):
        plan = _plan(query, capsys)
        tree = plan.split("\n\n")[0]
        shuffles_by_key = plan.count("Arguments: hashpartitioning")
        aggregates = len(re.findall(r"HashAggregate", tree))
        # Every shuffle by key sits between a partial aggregate below it and a final one above it.
        assert shuffles_by_key >= 1 and aggregates >= 2 * shuffles_by_key
        assert "partial_count" in plan
