"""Properties checked on generated rows against plain-Python answers."""

import csv
import datetime as dt
import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from routerank.operators.ranking import top_n_per_group
from routerank.operators.counting import windowed_counts
from routerank.schemas import ROUTE_FIELDS, TIMED_ROUTE_SCHEMA
from routerank.streaming.runner import run_to_end
from routerank.streaming.window_log import WindowLogOutputs, compact_window_log, read_batch_folders, start_window_log_job
from tests.conftest import as_multiset, routes_df

PLAIN = st.text(alphabet=list("AZaz09 \\NÜø-."), max_size=6)
QUOTED = st.text(alphabet=list('AZ09 ,"'), max_size=6).map(lambda v: '"' + v.replace('"', '""') + '"')
LINE = st.lists(st.one_of(PLAIN, QUOTED), min_size=1, max_size=12).map(",".join)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True)) if line else []


CODES = st.sampled_from(["AAA", "aaa", "AAA ", "BBB", "\\N", None])
IDS = st.sampled_from(["1", "01", "\\N", None])
DESTS = st.sampled_from(["X", "Y", None])


T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _write_file(folder, index, rows):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:02d}.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(ROUTE_FIELDS) + ",eventTs\n")
        for code, ident, ts in rows:
            out.write(f"ZZ,1,{code},{ident},DST,2,,0,E1,{ts.strftime('%Y-%m-%dT%H:%M:%S.%f')}Z\n")
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def test_any_split_into_files_gives_the_batch_answer(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        (rng.choice(["AAA", "BBB", "CCC", "DDD"]), rng.choice(["1", "2"]), T0 + dt.timedelta(seconds=rng.randint(0, 7200)))
        for _ in range(120)
    ]
    static = spark.createDataFrame(rows, "sourceAirport string, sourceAirportId string, eventTs timestamp")
    expected = as_multiset(
        top_n_per_group(windowed_counts(static, "eventTs", "1 hour", "30 minutes"), 3, ["windowStart", "windowEnd"])
        .select("sourceAirport", "sourceAirportId", "windowStart", "windowEnd", "countRoutes")
        .collect()
    )
    for split in range(3):
        files = rng.randint(1, 5)
        landing = str(tmp_path / f"split{split}" / "landing")
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cuts = sorted(rng.sample(range(1, len(rows)), files - 1))
        for index, (lo, hi) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
            _write_file(landing, index, shuffled[lo:hi])
        outputs = WindowLogOutputs(log_dir=str(tmp_path / f"split{split}" / "log"))
        query = start_window_log_job(
            spark, landing, str(tmp_path / f"split{split}" / "cp"), outputs, n=3, time_col="eventTs",
            schema=TIMED_ROUTE_SCHEMA, window="1 hour", slide="30 minutes", watermark="1 day",
            trigger_seconds=None,
        )
        run_to_end(query)
        got = as_multiset(compact_window_log(read_batch_folders(spark, outputs.log_dir), 3).collect())
        assert got == expected, f"split {split} into {files} files"


VALUE = st.one_of(st.none(), st.text(alphabet=list(' ,"\\NÜø0aZ'), max_size=6))


@SLOW
@given(st.lists(st.tuples(*[VALUE] * 9), min_size=1, max_size=20))
def test_csv_round_trip_changes_only_empty_strings(spark, tmp_path_factory, rows):
    from routerank.sources.csv_files import read_landed_routes, write_csv

    path = str(tmp_path_factory.mktemp("roundtrip"))
    write_csv(routes_df(spark, rows).repartition(2), path)
    back = read_landed_routes(spark, path).collect()
    expected = [tuple(None if v == "" else v for v in row) for row in rows]
    assert as_multiset(back) == as_multiset(expected)
