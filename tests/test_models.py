"""Model invariants on a small made-up table with a planted signal."""

import datetime as dt

import pytest

from fixturelab.models import  search

FEATURES = ["x1", "x2"]


def _check_probabilities(scored):
    rows = scored.collect()
    for r in rows:
        p = (r["p_away"], r["p_draw"], r["p_home"])
        assert all(0.0 <= x <= 1.0 for x in p)
        assert abs(sum(p) - 1.0) < 1e-9
        best = max(p)
        assert r["prediction"] == ("A" if p[0] == best else "D" if p[1] == best else "H")
    return rows


def test_candidates_follow_sorted_parameter_names():
    got = search.candidates({"n_estimators": [1, 2], "max_depth": [5, None]})
    assert got == [{"max_depth": 5, "n_estimators": 1}, {"max_depth": 5, "n_estimators": 2},
                   {"max_depth": None, "n_estimators": 1}, {"max_depth": None, "n_estimators": 2}]
