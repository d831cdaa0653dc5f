import os

import pytest
from pyspark.sql import functions as F
from routerank.operators.layout import reshard
from routerank.sources.csv_files import read_landed_routes, write_csv
from tests.conftest import as_multiset, route, routes_df

# Made-up routes with values a CSV round trip could damage.
AWKWARD = [
    route(" ABC ", "\\N", "007", "70AA", "a,b", 'q"r', None, "0", "738 319"),
    route("MØ", "", "abc", "1", "ÄÖÜ", "x\\", "Y", "0", "  "),
    route("MØ", "", "abc", "1", "ÄÖÜ", "x\\", "Y", "0", "  "),
]


def test_round_trip_keeps_values_and_repeats(spark, tmp_path):
    path = str(tmp_path / "landed")
    write_csv(routes_df(spark, AWKWARD).repartition(3), path)
    back = read_landed_routes(spark, path).collect()
    expected = [tuple(None if v == "" else v for v in row) for row in AWKWARD]
    assert as_multiset(back) == as_multiset(expected)


def test_extra_columns_are_dropped(spark, tmp_path):
    path = str(tmp_path / "extra")
    write_csv(routes_df(spark, AWKWARD).withColumn("note", F.lit("x")), path)
    assert "note" not in read_landed_routes(spark, path).columns


def test_rows_are_dealt_to_their_file_before_its_task_reads_them(spark):
    rows = [route(src=str(i)) for i in range(50)]
    parts = reshard(routes_df(spark, rows).repartition(3), 6)
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
    sizes = [row["count"] for row in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 3
    assert as_multiset(parts.collect()) == as_multiset(rows)


def test_reshard_rejects_bad_counts(spark):
    with pytest.raises(ValueError):
        reshard(routes_df(spark, AWKWARD), 0)


def test_short_rows_are_padded_and_long_rows_cut(spark, tmp_path):
    folder = tmp_path / "ragged"
    folder.mkdir()
    header = "airline,airlineId,sourceAirport,sourceAirportId,destinationAirport,destinationAirportId,codeShare,stops,equipment"
    (folder / "part-0.csv").write_text(header + "\nAA,1,QDD,007\nAA,1,QDD,007,QZZ,9900,,0,738,x,y\n")
    rows = sorted(read_landed_routes(spark, str(folder)).collect(), key=lambda r: r.destinationAirport or "")
    assert rows[0].sourceAirportId == "007" and rows[0].destinationAirport is None and rows[0].equipment is None
    assert rows[1].equipment == "738"
