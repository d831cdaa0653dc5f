from routerank.sources.csv_files import read_feed_inferred
from routerank.schemas import ROUTE_FIELDS

# Made-up feed lines covering the shapes the parser must handle.
LINES = [
    (1, "Q2,71,QER,9011,QZN,9012,,0,XJ2"),
    (2, 'QE,72,QUX,9013,QVT,9014,,0,"2YS,NFZ"'),
    (3, "XX,12,ABC,007,DEF,\\N,Y,0"),
    (4, "XX,12,ABC,70AA,DEF,88,,0,738,x,"),
    (5, ""),
    (6, "QF,73,QFL,,QHS,9015,,0,FXG  "),
    (7, " abc,Ü1,abc ,1,ÄÖÜ,2,,0,E1"),
    (8, "Q2,71,QER,9011,QZN,9012,,0,XJ2"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "lineId long, line string")


def test_inferred_scan_turns_numeric_ids_into_numbers(spark, tmp_path):
    path = tmp_path / "feed.dat"
    path.write_text("XX,12,ABC,007,DEF,5,,0,E1\nYY,13,ABD,008,DEG,6,,0,E2\n", encoding="utf-8")
    df = read_feed_inferred(spark, str(path))
    assert df.columns == list(ROUTE_FIELDS)
    types = dict(df.dtypes)
    assert types["sourceAirportId"] == "int"
    assert sorted(r.sourceAirportId for r in df.collect()) == [7, 8]


def test_inferred_scan_keeps_all_fields_after_a_short_first_line(spark, tmp_path):
    path = tmp_path / "feed.txt"
    path.write_text("QX,81,QAA,9001\nQX,81,QAA,9001,QZZ,9900,Y,0,XJ1\n")
    df = read_feed_inferred(spark, str(path))
    assert df.columns == list(ROUTE_FIELDS) and dict(df.dtypes)["stops"] == "int"
    assert {r.equipment for r in df.collect()} == {None, "XJ1"}


def test_inferred_scan_takes_only_true_and_false_as_boolean(spark, tmp_path):
    path = tmp_path / "feed.txt"
    path.write_text("QX,81,QAA,9001,QZZ,9900,Y,True,XJ1\nQX,81,QAA,9001,QZZ,9900,,false,XJ1\n")
    df = read_feed_inferred(spark, str(path))
    assert dict(df.dtypes)["codeShare"] == "string" and dict(df.dtypes)["stops"] == "boolean"
    assert {(r.codeShare, r.stops) for r in df.collect()} == {("Y", True), (None, False)}
