import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from routerank.schemas import ROUTE_FIELDS


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("routerank-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def route(airline=None, airline_id=None, src=None, src_id=None, dst=None, dst_id=None, code_share=None,
          stops="0", equipment=None):
    """One route row in declared field order."""
    return (airline, airline_id, src, src_id, dst, dst_id, code_share, stops, equipment)


def canon(value):
    if value is None:
        return "<null>"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    return str(value)


def as_multiset(rows):
    return Counter(tuple(canon(v) for v in r) for r in rows)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("flight_routes", "route_arrivals", "feed_lines", "landing_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def routes_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ROUTE_FIELDS))
