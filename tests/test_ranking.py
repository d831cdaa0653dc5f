import random

import pytest
from pyspark.sql import functions as F

from routerank.operators.counting import count_distinct_by_key
from routerank.operators.ranking import number_rows, top_n_per_group
from routerank.schemas import SOURCE_KEY
from tests.conftest import route, routes_df


def _pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _landing_files():
    # Made-up landing files for the test: one busy key over two files, a second key, and singles.
    return [
        [route("QX", "81", "QHU", "9100", "QZZ", "9900")] * 5 + [route("QX", "81", "QSM", "9200", "QHU", "9100")] * 2,
        [route("QX", "81", "QHU", "9100", "QYY", None)] * 4,
        [route("QY", "82", "QSM", "9200", "QYY", "9901")] + [
            route("QY", "82", f"QS{i}", str(9300 + i), "QHU", "9100") for i in range(6)
        ],
    ]


def test_distinct_destinations_ignore_repeats(spark):
    rows = [route("A", "1", "QDD", "1", "ABC", "1")] * 4 + [
        route("A", "1", "QDD", "1", "abc", "1"),
        route("A", "1", "QDD", "1", "ABC ", "1"),
        route("A", "1", "QDD", "1", None, "1"),
        route("A", "1", "NUL", "2", None, "1"),
    ]
    out = dict(
        ((r.sourceAirport, r.n) for r in count_distinct_by_key(routes_df(spark, rows), SOURCE_KEY, "destinationAirport", "n").collect())
    )
    assert out == {"QDD": 3, "NUL": 0}


def test_number_rows_matches_a_brute_force_ranking(spark):
    rng = random.Random(7)
    codes = ["AAA", "aaa", "AAA ", " AAA", "BBB", "Ü", None]
    ids = ["1", "01", "\\N", None, "2"]
    rows = [(rng.choice(codes), rng.choice(ids), rng.randint(0, 5)) for _ in range(400)]
    keyed = {}
    for code, ident, count in rows:
        keyed[(code, ident)] = count
    data = [(c, i, n) for (c, i), n in keyed.items()]
    df = spark.createDataFrame(data, "sourceAirport string, sourceAirportId string, countRoutes long").repartition(7)
    ranked = number_rows(df, SOURCE_KEY, "countRoutes", "sourceRank").collect()

    def sort_key(row):
        code, ident, count = row
        return (-count, code is not None, code or "", ident is not None, ident or "")

    expected = [(c, i, n, pos + 1) for pos, (c, i, n) in enumerate(sorted(data, key=sort_key))]
    got = sorted(((r.sourceAirport, r.sourceAirportId, r.countRoutes, r.sourceRank) for r in ranked), key=lambda t: t[3])
    assert got == expected


def test_top_n_per_group_keeps_whole_small_groups(spark):
    data = [("w1", "A", "1", 3), ("w1", "B", "2", 3), ("w1", "C", "3", 1), ("w2", "D", "4", 1)]
    df = spark.createDataFrame(data, "w string, sourceAirport string, sourceAirportId string, countRoutes long")
    out = top_n_per_group(df, 2, ["w"]).orderBy("w", F.desc("countRoutes"), "sourceAirport").collect()
    assert [(r.w, r.sourceAirport) for r in out] == [("w1", "A"), ("w1", "B"), ("w2", "D")]
