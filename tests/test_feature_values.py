"""The feature table and the report of expected values, checked by hand and by order."""

import datetime as dt
import os

import pytest

from fixturelab.operators import features

TYPED = ("match_id long, match_date date, div string, season string, home_team string, away_team string, home_goals long, "
         "away_goals long, full_time_result string, home_reds long, away_reds long")


def test_features_of_a_made_up_fixture(spark):
    games = [(1, dt.date(2024, 9, 1), "X1", "24_25", "A", "B", 2, 0, "H", 0, 1), (2, dt.date(2024, 9, 8), "X1", "24_25", "B", "A", 1, 0, "H", 0, 0),
             (3, dt.date(2024, 9, 15), "X1", "24_25", "A", "B", 1, 1, "D", 2, 0), (4, dt.date(2024, 9, 25), "X1", "24_25", "A", "B", 5, 5, "D", 0, 0)]
    history = spark.createDataFrame(games, TYPED)
    places = spark.createDataFrame([("A", "a", 0.0, 0.0), ("B", "b", 0.0, 1.0)], "team string, place string, lat double, lon double")
    row = features.match_features(history, history, places).where("match_id = 4").first().asDict()
    # Before 25 September A has won one of three, at home twice: (1.5 * 2 + 0 * 1) / 3 goals a game.
    expected = {"HT_OW%_20": 0.33, "HT_OL%_20": 0.33, "HT_OAGS_20": 1.0, "HT_OAGC_20": 0.67, "HT_LC_20": 0, "HT_HW%_5": None, "HT_AW%_5": None,
                "HT_RC_1": 2, "HT_RD": 10, "AT_OW%_20": 0.33, "AT_OAGS_20": 0.67, "AT_OAGC_20": 1.0, "AT_RC_1": 0, "AT_RD": 10}
    assert {k: row[k] for k in expected} == expected
    assert row["AT_DT"] == pytest.approx(111.2, abs=0.2)
    first = features.match_features(history, history, places).where("match_id = 1").first()
    assert first["HT_OW%_20"] is None and first["HT_RD"] is None
