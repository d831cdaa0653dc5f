"""Each batch query over the given tables equals its DuckDB statement, as a multiset of rows."""

import os

import pytest

from routerank.plans import (
    activity,
    layouts,
    route_report,
)
from routerank.schemas import ROUTE_FIELDS
from tests.conftest import as_multiset, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimated_destinations_stay_close(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    columns, expected = duck(tables_dir, activity.DESTINATIONS_OVER_DAYS_SQL)
    df = activity.destinations_over_days(spark, tables_dir)
    assert df.columns == columns
    found = {tuple(row[:3]): row[3] for row in df.collect()}
    exact = {tuple(row[:3]): row[3] for row in expected}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - exact[key]) <= 0.1 * exact[key] for key in exact)


def test_reshard_spreads_every_row_over_six_files(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    df = layouts.reshard_routes(spark, tables_dir)
    rows = df.collect()
    _, expected = duck(tables_dir, f"SELECT {', '.join(ROUTE_FIELDS)} FROM flight_routes")
    assert as_multiset(tuple(r)[:9] for r in rows) == as_multiset(expected)
    sizes = {}
    for r in rows:
        sizes[r.fileIndex] = sizes.get(r.fileIndex, 0) + 1
    assert sorted(sizes) == [0, 1, 2, 3, 4, 5]
    assert max(sizes.values()) - min(sizes.values()) <= len(rows) // 6 // 10 + 8
