"""The airport directory and the network's scores, on small tables and against other ways to get them."""

import numpy as np
import pytest

from routerank.plans import airports
from tests.conftest import as_multiset, duck, route, routes_df


def test_directory_joins_spellings_and_picks_the_commonest_id(spark):
    rows = [
        route(src="ABC", src_id="7", dst=" abc ", dst_id="007"),
        route(src="abc", src_id="7", dst="XYZ", dst_id="7"),
        route(src="  ", src_id="9", dst="TIE", dst_id="b"),
        route(src="TIE", src_id="a", dst=None, dst_id="1"),
        route(src="NON", src_id="\\N", dst="non", dst_id=""),
        route(src="ßé", src_id=None, dst="", dst_id="5"),
    ]
    found = {r.airport: tuple(r)[1:] for r in airports.directory(routes_df(spark, rows)).collect()}
    assert found == {
        "ABC": ("7", True, [" abc ", "ABC", "abc"], 2, 1),
        "XYZ": ("7", True, ["XYZ"], 0, 1),
        "TIE": ("a", False, ["TIE"], 1, 1),
        "NON": (None, False, ["NON", "non"], 1, 1),
        "ßé": (None, False, ["ßé"], 1, 0),
    }
    assert airports.directory(routes_df(spark, [])).count() == 0


def test_directory_equals_its_statement(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    found = airports.airport_directory(spark, tables_dir)
    names, rows = duck(tables_dir, airports.AIRPORT_DIRECTORY_SQL)
    assert found.columns == names and as_multiset(found.collect()) == as_multiset(rows)


def test_importance_is_where_an_endless_traveller_ends(spark, tmp_path):
    links = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("a", "A"), ("B", "D"), (None, "E"), ("F", None)]
    found = airports.importance(routes_df(spark, [route(src=a, dst=b) for a, b in links]), str(tmp_path / "run"))
    found = {r.airport: r.importance for r in found.collect()}
    names = sorted({code for link in links for code in link if code})
    moves = np.zeros((len(names), len(names)))
    for a, b in links:
        if a and b:
            moves[names.index(a), names.index(b)] += 1
    leaving = moves.sum(axis=1, keepdims=True)
    moves = np.where(leaving > 0, 0.85 * moves / np.maximum(leaving, 1) + 0.15 / len(names), 1 / len(names))
    lasting = np.linalg.matrix_power(moves, 1000)[0]
    assert found == pytest.approx(dict(zip(names, lasting)), abs=1e-9)
    assert sum(found.values()) == pytest.approx(1)
    assert airports.importance(routes_df(spark, []), str(tmp_path / "none")).count() == 0
