"""Hand-worked form cases.  Team names and results are made up for the tests."""

import datetime as dt

import pytest

from fixturelab.operators import form

D = dt.date
SCHEMA = ("match_id long, match_date date, season string, div string, home_team string, away_team string, "
          "home_goals long, away_goals long, full_time_result string, home_reds long, away_reds long")

ASH_GAMES = [
    (1, D(2024, 4, 20), "23_24", "E1", "Ash", "Birch", 2, 0, "H", 0, 0),
    (2, D(2024, 4, 27), "23_24", "E1", "Cedar", "Ash", 1, 1, "D", 0, 0),
    (3, D(2024, 8, 17), "24_25", "E0", "Ash", "Cedar", 0, 1, "A", 1, 0),
    (4, D(2024, 8, 24), "24_25", "E0", "Ash", "Birch", 3, 1, "H", None, None),
    (5, D(2024, 8, 31), "24_25", "E0", "Birch", "Ash", 2, 0, "H", 0, 2),
]


@pytest.fixture(scope="module")
def ash_profile(spark):
    matches = spark.createDataFrame(ASH_GAMES, SCHEMA)
    apps = form.team_appearances(matches)
    dates = [D(2024, 4, 20), D(2024, 8, 17), D(2024, 8, 24), D(2024, 8, 31), D(2024, 9, 7)]
    probes = spark.createDataFrame([("Ash", d) for d in dates], "team string, date date")
    rows = form.form_profile(form.window_stats(apps, probes)).collect()
    return {r["date"]: r for r in rows}


def _scope(row, scope):
    return tuple(row[f"{scope}_{k}"] for k in form.PROFILE_STATS)


def test_ash_overall_and_home_form(ash_profile):
    p = ash_profile
    assert _scope(p[D(2024, 4, 20)], "all") == (None,) * 6
    assert _scope(p[D(2024, 8, 17)], "all") == (None,) * 6
    assert _scope(p[D(2024, 8, 24)], "all") == (1, 1, 0.33, 0.33, 1.0, 0.67)
    assert _scope(p[D(2024, 8, 24)], "home") == (None,) * 6
    assert _scope(p[D(2024, 8, 31)], "all") == (1, 1, 0.5, 0.25, 1.5, 0.75)
    home = _scope(p[D(2024, 8, 31)], "home")
    assert home[:2] == (1, 1) and home[2] == pytest.approx(2 / 3) and home[3] == pytest.approx(1 / 3)
    assert home[4:] == (1.67, 0.67)
    assert _scope(p[D(2024, 9, 7)], "all") == (1, 1, 0.4, 0.4, 1.2, 1.0)
    for d in p:
        assert _scope(p[d], "away") == (None,) * 6


def test_overall_goal_means_are_rounded_twice(spark):
    games = []
    for i, goals in enumerate([1, 0, 0]):
        games.append((10 + i, D(2024, 1, 1 + i), "23_24", "E1", "Tern", f"O{i}", goals, 0, "D", 0, 0))
    for i, goals in enumerate([1, 0, 0, 0]):
        games.append((20 + i, D(2024, 2, 1 + i), "23_24", "E1", f"P{i}", "Tern", 0, goals, "D", 0, 0))
    apps = form.team_appearances(spark.createDataFrame(games, SCHEMA))
    probes = spark.createDataFrame([("Tern", D(2024, 3, 1))], "team string, date date")
    row = form.overall_form(form.window_stats(apps, probes)).collect()[0]
    assert row["goals_scored"] == 0.28


def test_same_day_games_are_not_history(spark):
    games = [(i, D(2024, 5, 1), "23_24", "E1", "Wren", f"Q{i}", 1, 0, "H", 0, 0) for i in range(4)]
    games.append((9, D(2024, 5, 2), "23_24", "E1", "Wren", "Q9", 1, 0, "H", 0, 0))
    apps = form.team_appearances(spark.createDataFrame(games, SCHEMA))
    stats = form.window_stats(apps, form.history_probes(apps), with_ids=True)
    rows = {(r["team"], r["date"], r["scope"]): r["games"] for r in form.recent_games(stats).collect()}
    assert ("Wren", D(2024, 5, 1), "All") not in rows
    assert rows[("Wren", D(2024, 5, 2), "All")] == 4
    assert rows[("Wren", D(2024, 5, 2), "Home")] == 4


def test_segments_do_not_change_windows(spark):
    """A long history split into yearly segments gives the same windows as one segment."""
    games = []
    for i in range(60):
        d = D(2020, 1, 1) + dt.timedelta(days=23 * i)
        home = i % 2 == 0
        games.append((100 + i, d, "s", "E1", "Kite" if home else f"R{i}", f"R{i}" if home else "Kite",
                      i % 3, i % 2, "HDA"[i % 3], 0, 0))
    apps = form.team_appearances(spark.createDataFrame(games, SCHEMA))
    probes = form.history_probes(apps)
    from pyspark.sql import functions as F

    yearly = form.recent_games(form.window_stats(apps, probes, with_ids=True)).collect()
    single = form.recent_games(form.window_stats(apps, probes, segment=lambda d: F.lit(0), with_ids=True)).collect()
    assert sorted(map(tuple, yearly)) == sorted(map(tuple, single))


def test_windows_reach_back_across_many_sparse_segments(spark):
    """Two games a year: a 20-game window spans ten earlier yearly segments."""
    from pyspark.sql import functions as F

    games = []
    for year in range(2005, 2020):
        for k, month in enumerate((3, 9)):
            mid = year * 10 + k
            games.append((mid, D(year, month, 1), f"s{year}", "E1", "Lark" if k == 0 else "Opp",
                          "Opp" if k == 0 else "Lark", 1, 0, "H", 0, 0))
    apps = form.team_appearances(spark.createDataFrame(games, SCHEMA))
    probes = form.history_probes(apps)
    yearly = {(r["team"], r["date"], r["scope"]): list(r["match_ids"]) for r in
              form.recent_games(form.window_stats(apps, probes, with_ids=True)).collect()}
    single = {(r["team"], r["date"], r["scope"]): list(r["match_ids"]) for r in
              form.recent_games(form.window_stats(apps, probes, segment=lambda d: F.lit(0), with_ids=True)).collect()}
    assert yearly == single
    last = yearly[("Lark", D(2019, 9, 1), "All")]
    assert len(last) == 20 and last[0] == 20190 and last[-1] == 20091
    assert yearly[("Lark", D(2019, 9, 1), "Home")] == [20190, 20180, 20170, 20160, 20150]


def test_home_games_count_however_long_ago(spark):
    """Three home games, then only away games for 24 years: the home window still holds the three."""
    games = [(i, D(1990, 5, 1 + i), "89_90", "E1", "Rook", f"S{i}", 2, 0, "H", 0, 0) for i in range(3)]
    games += [(100 + 2 * y + k, D(1991 + y, 3 + k, 1), "s", "E1", f"T{k}", "Rook", 1, 0, "H", 0, 0)
              for y in range(24) for k in range(2)]
    apps = form.team_appearances(spark.createDataFrame(games, SCHEMA))
    probes = spark.createDataFrame([("Rook", D(2015, 1, 1))], "team string, date date")
    rows = {r["scope"]: list(r["match_ids"]) for r in
            form.recent_games(form.window_stats(apps, probes, with_ids=True)).collect()}
    assert rows["Home"] == [2, 1, 0]
    assert rows["Away"] == [147, 146, 145, 144, 143] and len(rows["All"]) == 20


def test_few_probe_dates_sort_only_the_games_of_their_segments(spark):
    games = [(i, D(2010 + i // 4, 1 + 3 * (i % 4), 1), "s", "E0", *(("Ash", "Birch") if i % 3 else ("Birch", "Ash")), i % 4, 1, "HDA"[i % 3], i % 2, 0)
             for i in range(60)]
    apps = form.team_appearances(spark.createDataFrame(games, SCHEMA))
    probes = spark.createDataFrame([("Ash", D(2024, 8, 1)), ("Ash", D(2026, 1, 9)), ("Cedar", D(2026, 1, 9))], "team string, date date")
    every, few = (form.window_stats(apps, probes, with_ids=True, few_dates=few) for few in (False, True))
    assert sorted(map(str, few.collect())) == sorted(map(str, every.collect()))
    plans = [stats._jdf.queryExecution().optimizedPlan().toString() for stats in (every, few)]
    assert ["LeftSemi" in plan for plan in plans] == [False, True]
