"""Model features of a match: both sides' form before the match date and the away side's travel.

``match_features`` attaches, to every row of a match table, the home side's (``HT_``) and away
side's (``AT_``) form profile as of the match date plus the great-circle distance between the two
teams (``AT_DT``).  History never includes the probe rows themselves unless they are played
matches, so the same operator serves played matches and future fixtures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.operators import form, geo
from fixturelab.operators.cleaning import project_rename

# Feature suffixes by form_profile column; the window sizes are part of the stored names.
FEATURE_SUFFIXES = (
    ("all_league_change", "LC_20"), ("all_win_rate", "OW%_20"), ("all_loss_rate", "OL%_20"),
    ("all_goals_scored", "OAGS_20"), ("all_goals_conceded", "OAGC_20"),
    ("home_win_rate", "HW%_5"), ("home_loss_rate", "HL%_5"), ("home_goals_scored", "HAGS_5"),
    ("home_goals_conceded", "HAGC_5"),
    ("away_win_rate", "AW%_5"), ("away_loss_rate", "AL%_5"), ("away_goals_scored", "AAGS_5"),
    ("away_goals_conceded", "AAGC_5"),
    ("last_red_cards", "RC_1"), ("rest_days", "RD"),
)

SIDE_FEATURES = tuple(s for _, s in FEATURE_SUFFIXES)
NUMERIC_FEATURES = tuple(f"HT_{s}" for s in SIDE_FEATURES) + tuple(f"AT_{s}" for s in SIDE_FEATURES) + ("AT_DT",)

ODDS_COLUMNS = ("AVG_BETH", "AVG_BETD", "AVG_BETA", "MAX_BETH", "MAX_BETD", "MAX_BETA",
                "MAX_BETH_COMP", "MAX_BETD_COMP", "MAX_BETA_COMP")


def _side(profile: DataFrame, prefix: str, team_col: str) -> DataFrame:
    return profile.select(
        F.col("team").alias(team_col), F.col("date").alias("__probe_date"),
        *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in FEATURE_SUFFIXES],
    )


def match_features(probes: DataFrame, history: DataFrame, locations: DataFrame,
                   id_col: str = "match_id", date_col: str = "match_date", few_dates: bool = False) -> DataFrame:
    """``probes`` (rows with id, date, home_team, away_team) with the 31 numeric features added.

    ``history`` holds typed played matches.  The form profile is computed once per distinct
    (team, date) of the probes and joined back to each side with equi-joins on (team, date).
    ``few_dates`` tells that the probes lie in few years of the history.
    """
    apps = form.team_appearances(history)
    sides = (probes.select(F.col("home_team").alias("team"), F.col(date_col).alias("date"))
             .unionByName(probes.select(F.col("away_team").alias("team"), F.col(date_col).alias("date")))
             .where(F.col("date").isNotNull()).distinct())
    profile = form.form_profile(form.window_stats(apps, sides, few_dates=few_dates))
    home = _side(profile, "HT", "home_team")
    away = _side(profile, "AT", "away_team")
    out = (
        probes.join(home, (probes["home_team"] == home["home_team"]) & (probes[date_col] == home["__probe_date"]), "left")
        .drop(home["home_team"]).drop(home["__probe_date"])
    )
    out = (
        out.join(away, (out["away_team"] == away["away_team"]) & (out[date_col] == away["__probe_date"]), "left")
        .drop(away["away_team"]).drop(away["__probe_date"])
    )
    out = geo.travel_distance(out, locations).withColumnRenamed("km", "AT_DT")
    return out


def model_table(featured: DataFrame, id_col: str = "match_id", date_col: str = "match_date",
                result_col: str | None = "full_time_result", keep: tuple[str, ...] = ()) -> DataFrame:
    """The model-ready projection: keys, result, odds summaries, the 31 numeric features and ``keep``."""
    names = {id_col: id_col, date_col: "date", **{c: c for c in ("div", "home_team", "away_team")}}
    if result_col:
        names[result_col] = "FTR"
    return project_rename(featured, names | {c: c for c in (*ODDS_COLUMNS, *NUMERIC_FEATURES, *keep)})
