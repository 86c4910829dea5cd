"""League tables, meetings, reliability, bookmakers and audits on hand-worked, made-up games."""

import datetime as dt

import pytest

from fixturelab.operators import audit, league, markets, team_names
from fixturelab.operators.odds import Bookmaker

GAME = ("match_id long, div string, season string, match_date date, home_team string, away_team string, home_goals long, "
        "away_goals long, full_time_result string")


def _day(n):
    return dt.date(2024, 8, n)


@pytest.fixture
def games(spark):
    rows = [(1, "X1", "24_25", _day(1), "A", "B", 2, 0, "H"), (2, "X1", "24_25", _day(1), "C", "D", 1, 1, "D"),
            (2, "X1", "24_25", _day(1), "C", "D", 1, 1, "D"),  # a copy
            (3, "X1", "24_25", _day(3), "B", "A", 1, 0, "H"), (4, "X1", "24_25", _day(3), "B", "A", 0, 3, "A"),  # twice in a day
            (5, "X1", "24_25", _day(5), "D", "C", None, None, None), (6, "X1", "24_25", _day(7), "A", "B", 0, 0, "D"),
            (7, "X1", "24_25", _day(7), "C", "E", 4, 0, "H"), (8, "X1", "24_25", None, "A", "B", 9, 0, "H")]
    return spark.createDataFrame(rows, GAME)


def test_positions_before_each_match_day(games):
    rows = {(r.team, r.date.day): (r.played, r.points, r.goal_difference, r.position, r.change)
            for r in league.league_positions(games).collect()}
    # Day 1: A 3 points, C and D 1 with equal goals, B 0.  Day 3: A and B win one each.
    assert rows == {
        ("A", 1): (0, 0, 0, None, None), ("B", 1): (0, 0, 0, None, None), ("C", 1): (0, 0, 0, None, None), ("D", 1): (0, 0, 0, None, None),
        ("A", 3): (1, 3, 2, 1, None), ("B", 3): (1, 0, -2, 4, None), ("C", 5): (1, 1, 0, 3, None), ("D", 5): (1, 1, 0, 3, None),
        ("A", 7): (3, 6, 4, 1, 0), ("B", 7): (3, 3, -4, 2, 2), ("C", 7): (1, 1, 0, 3, 0), ("E", 7): (0, 0, 0, None, None)}


def test_meetings_turn_sides_and_leave_out_the_same_day(games):
    rows = {r.match_id: (r.meetings, r.home_wins, r.draws, r.away_wins, r.last_meeting) for r in league.head_to_head(games).collect()}
    assert rows == {1: (0, 0, 0, 0, None), 2: (0, 0, 0, 0, None), 3: (1, 0, 0, 1, _day(1)), 4: (1, 0, 0, 1, _day(1)),
                    5: (1, 0, 1, 0, _day(1)), 6: (3, 2, 0, 1, _day(3)), 7: (0, 0, 0, 0, None)}


def test_both_sources_have_equal_counts(spark):
    rows = [("m", 0.2, 0.3, 0.5, 2.0, 4.0, 4.0, "H"), ("m", 0.0, 0.0, 1.0, 1.0, 3.0, 3.0, "A"), ("m", 0.2, 0.3, 0.5, None, 4.0, 4.0, "H"),
            ("m", 0.2, 0.3, 0.5, 0.0, 4.0, 4.0, "H")]
    scored = spark.createDataFrame(rows, "model_version string, p_away double, p_draw double, p_home double, AVG_BETH double, "
                                         "AVG_BETD double, AVG_BETA double, full_time_result string")
    report = {(r.source, r.bin): (r.predictions, round(r.mean_probability, 6), r.actual_rate)
              for r in markets.calibration_report(scored).collect()}
    assert report == {("model", 0): (2, 0.0, 0.5), ("model", 2): (1, 0.2, 0.0), ("model", 3): (1, 0.3, 0.0), ("model", 5): (1, 0.5, 1.0),
                      ("model", 9): (1, 1.0, 0.0), ("market", 2): (4, 0.225, 0.25), ("market", 5): (1, 0.5, 1.0), ("market", 6): (1, 0.6, 0.0)}


def test_shared_best_prices_count_for_each_bookmaker(spark):
    books = [Bookmaker(c, i, f"odds_{c}_h", f"odds_{c}_d", f"odds_{c}_a") for i, c in enumerate(("p", "q"), 1)]
    rows = [(1, "24_25", "2", "4", "4", "2.0", "3", "5"), (1, "24_25", "2", "4", "4", "2.0", "3", "5"),
            (2, "24_25", "2", "4", "4", "3", None, "1"), (3, "24_25", None, "4", "4", "x", "3", "5")]
    matches = spark.createDataFrame(rows, "match_id long, season string, " + ", ".join(f"{c} string" for b in books for c in (b.home, b.draw, b.away)))
    names = spark.createDataFrame([("p", "Parkers")], "code string, name string")
    report = {r.bookmaker: tuple(r)[1:] for r in markets.bookmaker_comparison(matches, books, names).collect()}
    # p has 2, 4, 4 twice: best at home and for the draw once, then for the draw and away.
    assert report["p"] == ("24_25", "Parkers", 2, pytest.approx(2 / 3), 0.0, pytest.approx(4 / 6))
    assert report["q"] == ("24_25", "q", 1, pytest.approx(1 / 3), pytest.approx(1 / 2 + 1 / 3 + 1 / 5 - 1), pytest.approx(2 / 3))


def test_every_fault_is_counted_in_its_column(spark):
    rows = [("f", 1, "01/08/24", "A", "B", "1", "0", "H", "2"), ("f", 1, "01/08/24", "A", "B", "1", "0", "H", "2"),
            ("f", 2, "2024-08-01", "C", "D", "1", "0", "H", "2"), ("f", 3, "02/08/24", "C", "D", "1", "0", None, "2"),
            ("f", 4, "03/08/24", "C", "D", "1", "0", "A", "2"), ("f", 5, "04/08/24", "C", "D", "x", "1.5", "A", "2"),
            ("f", 6, "05/08/24", "C", "D", "0", "1.0", "A", ""), ("g", 7, "01/08/24", "A", "B", "0", "0", "D", None)]
    loaded = spark.createDataFrame([(*r[:2], "X1", *r[2:]) for r in rows], "source_file string, match_id long, div string, match_date string, "
                                   "home_team string, away_team string, home_goals string, away_goals string, full_time_result string, odds_p_h string")
    examined = audit.examined_matches(loaded)
    report = {r.source_file: tuple(r)[1:] for r in audit.file_report(examined).collect()}
    assert report == {"f": (7, 1, 1, 1, 1, 2, 1, 1), "g": (1, 0, 0, 0, 0, 0, 0, 1)}
    assert {r.match_id: r.reasons for r in audit.unusable_matches(examined).collect()} == {2: ["undated"], 3: ["unresolved"], 4: ["contradictory"]}


def test_prices_are_followed_from_first_to_last_listing(spark):
    # Made-up listings of two fixtures by two bookmakers, stored out of order.
    def at(hour):
        return dt.datetime(2024, 8, 1, hour)

    rows = [(3, "C", "D", at(9), "3.0", None, "2.0", None, "2.5", None), (2, "A", "B", at(12), "2.2", "2.6", "3.1", "3.1", None, None),
            (1, "A", "B", at(8), "2.0", "2.0", "3.0", "3.4", "4.0", None), (4, "A", "B", at(12), "2.6", "2.2", "3.4", "3.2", None, None)]
    prices = ["xh", "yh", "xd", "yd", "xa", "ya"]
    listings = spark.createDataFrame(
        [(i, "X1", "01/08/2024", h, a, t, *p) for i, h, a, t, *p in rows],
        "fixture_id long, div string, match_date string, home_team string, away_team string, listed_at timestamp, "
        + ", ".join(f"{c} string" for c in prices))
    books = [Bookmaker("x", 1, "xh", "xd", "xa"), Bookmaker("y", 2, "yh", "yd", "ya")]
    found = {(r.home_team, r.outcome): r for r in markets.odds_movement(listings, books).collect()}
    assert {k: (r.listings, r.first_price, r.last_price, r.best_price, r.best_column, r.best_listed_at) for k, r in found.items()} == {
        ("A", "H"): (3, 2.0, 2.4, 2.6, "yh", at(12)), ("A", "D"): (3, 3.2, 3.3, 3.4, "yd", at(8)),
        ("A", "A"): (1, 4.0, 4.0, 4.0, "xa", at(8)), ("C", "H"): (1, 3.0, 3.0, 3.0, "xh", at(9)),
        ("C", "D"): (1, 2.0, 2.0, 2.0, "xd", at(9)), ("C", "A"): (1, 2.5, 2.5, 2.5, "xa", at(9))}
    assert found["A", "H"].movement == pytest.approx(0.2) and found["A", "A"].movement == 0


def test_spellings_of_a_team_share_the_one_in_use(spark):
    # Made-up spellings: a stray blank, and a ring that is a character of its own.
    matches = spark.createDataFrame([(1, "\u00c5by", "Aby"), (1, "\u00c5by", "Aby"), (2, "Aby", "\u00c5by "), (3, "\u00c5by", "Ost")],
                                    "match_id long, home_team string, away_team string")
    fixtures = spark.createDataFrame([("A\u030aby", "Ost"), ("A\u030aby", "A\u030aby")], "home_team string, away_team string")
    places = spark.createDataFrame([("Aby",), ("West",)], "team string")
    rows = {r[0]: tuple(r)[1:] for r in team_names.team_names(matches, fixtures, places).collect()}
    main = "\u00c5by"
    assert rows == {main: (main, 2, 0, False), "\u00c5by ": (main, 1, 0, False), "A\u030aby": (main, 0, 2, False),
                    "Aby": ("Aby", 2, 0, True), "Ost": ("Ost", 1, 1, False), "West": ("West", 0, 0, True)}
