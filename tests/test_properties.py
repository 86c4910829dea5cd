"""Property checks: the form window against a brute-force computation, and plan shape."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixturelab.operators import form

TEAMS = ["Alder", "Beech", "Cedar", "Damson"]
SCHEMA = ("match_id long, match_date date, season string, div string, home_team string, away_team string, "
          "home_goals long, away_goals long, full_time_result string, home_reds long, away_reds long")

# Made-up fixtures: a few teams, few dates (so same-day games are common), years apart.
match = st.tuples(
    st.integers(0, 3), st.integers(0, 3), st.integers(0, 40), st.integers(0, 3), st.integers(0, 3),
    st.sampled_from(["E0", "E1", "EC"]),
).filter(lambda m: m[0] != m[1])


def _rows(matches):
    rows = []
    for i, (h, a, day, hg, ag, div) in enumerate(matches):
        date = dt.date(2019, 12, 1) + dt.timedelta(days=day * 17)
        ftr = "H" if hg > ag else ("A" if hg < ag else "D")
        rows.append((1000 - i, date, f"s{date.year}", div, TEAMS[h], TEAMS[a], hg, ag, ftr, 0, 0))
    return rows


def _brute_force(rows):
    games = []
    for mid, d, season, div, home, away, hg, ag, ftr, _, _ in rows:
        games.append((home, d, mid, True))
        games.append((away, d, mid, False))
    out = {}
    for team, date in {(t, d) for t, d, _, _ in games}:
        for scope, n in (("All", 20), ("Home", 5), ("Away", 5)):
            mine = [(d, m) for t, d, m, is_home in games if t == team and d < date
                    and (scope == "All" or (scope == "Home") == is_home)]
            mine.sort(reverse=True)
            window = mine[:n]
            if len(window) >= 3:
                out[(team, date, scope)] = (len(window), [m for _, m in window])
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(match, min_size=1, max_size=60))
def test_window_matches_brute_force(spark, matches):
    rows = _rows(matches)
    apps = form.team_appearances(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {(r["team"], r["date"], r["scope"]): (r["games"], list(r["match_ids"]))
           for r in form.recent_games(form.window_stats(apps, form.history_probes(apps), with_ids=True)).collect()}
    assert got == _brute_force(rows)
