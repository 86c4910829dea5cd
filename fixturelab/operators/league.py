"""Standings over time: league positions before each match day, and earlier meetings of two teams.

Both first add up each day's games per team or pair, so later steps see one row per calendar day at
most, however many games a division or a pairing has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1


def dated_games(matches: DataFrame) -> DataFrame:
    """Typed matches with a date, each match once: rows with one match_id are copies."""
    return matches.where(F.col("match_date").isNotNull()).select(
        "match_id", "div", "season", F.col("match_date").alias("date"), "home_team", "away_team",
        "home_goals", "away_goals", "full_time_result").distinct()


def _has_result():
    return F.coalesce(F.col("full_time_result").isin("H", "D", "A"), F.lit(False))


def team_days(games: DataFrame) -> DataFrame:
    """Per (div, season, team, date) the games played that day with points, goal difference and goals.

    A day without a countable game, which needs a result and both goal counts, has zeros.
    """
    counts = _has_result() & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()

    def side(team: str, own: str, other: str, won: str):
        points = F.when(F.col("full_time_result") == won, WIN_POINTS).when(F.col("full_time_result") == "D", DRAW_POINTS).otherwise(0)
        return F.struct(F.col(team).alias("team"), counts.cast("long").alias("played"),
                        F.when(counts, points).otherwise(0).cast("long").alias("points"),
                        F.when(counts, F.col(own) - F.col(other)).otherwise(0).alias("goal_difference"),
                        F.when(counts, F.col(own)).otherwise(0).alias("goals"))

    sides = F.array(side("home_team", "home_goals", "away_goals", "H"), side("away_team", "away_goals", "home_goals", "A"))
    return games.select("div", "season", "date", F.inline(sides)).groupBy("div", "season", "team", "date").agg(
        *[F.sum(c).alias(c) for c in ("played", "points", "goal_difference", "goals")])


def league_positions(matches: DataFrame) -> DataFrame:
    """Every team's league position before each of its match days, and its change since the one before.

    A team's totals after a match day hold until its next one.  They are carried forward to the days
    in between on which its division plays, and each day's teams are ranked: by points, then goal
    difference, then goals scored; equal teams share a position.
    """
    totals = ["played", "points", "goal_difference", "goals"]
    days = team_days(dated_games(matches))
    team = Window.partitionBy("div", "season", "team").orderBy("date")
    after = days.select("div", "season", "team", "date", *[F.sum(c).over(team).alias(c) for c in totals],
                        F.col("played").alias("today"), F.lead("date").over(team).alias("next_date"))
    # One row per division and season; its days are calendar days.
    calendar = days.groupBy("div", "season").agg(F.collect_set("date").alias("days"))
    until = F.filter("days", lambda d: (d > F.col("date")) & (F.col("next_date").isNull() | (d <= F.col("next_date"))))
    standings = after.where("played > 0").join(calendar, ["div", "season"]).withColumn("day", F.explode(until))
    order = Window.partitionBy("div", "season", "day").orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals"))
    ranked = standings.withColumn("position", F.rank().over(order).cast("int")).where(F.col("day") == F.col("next_date"))
    columns = ["div", "season", "team", "date", "played", "points", "goal_difference", "position"]
    # Before a team's first counted game it has no place in the table.
    unplaced = after.where(F.col("played") == F.col("today")).select(
        "div", "season", "team", "date", *[F.lit(0).cast("long").alias(c) for c in totals[:3]], F.lit(None).cast("int").alias("position"))
    rows = ranked.withColumn("date", F.col("day")).select(*columns).unionByName(unplaced)
    return rows.withColumn("change", F.lag("position").over(team) - F.col("position"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """For every dated match, the earlier meetings of its two teams, at either ground, as they stood
    before that day: their number, wins of either side, draws and the newest one's date."""
    games = dated_games(matches).withColumn("first", F.least("home_team", "away_team")).withColumn(
        "second", F.greatest("home_team", "away_team"))
    first_at_home = F.col("first") == F.col("home_team")
    winner = F.when(F.col("full_time_result") == "D", "draws").when(
        (F.col("full_time_result") == "H") == first_at_home, "first_wins").otherwise("second_wins")
    kinds = ["first_wins", "second_wins", "draws"]
    days = games.withColumn("winner", F.when(_has_result(), winner)).groupBy("first", "second", "date").agg(
        *[F.count_if(F.col("winner") == k).alias(k) for k in kinds])
    before = Window.partitionBy("first", "second").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    met = F.greatest(*kinds) > 0
    earlier = days.select("first", "second", "date", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(k) for k in kinds],
                          F.max(F.when(met, F.col("date"))).over(before).alias("last_meeting"))
    both = games.join(earlier, ["first", "second", "date"])
    return both.select(
        "match_id", "date", "home_team", "away_team", (F.col("first_wins") + F.col("second_wins") + F.col("draws")).alias("meetings"),
        F.when(first_at_home, F.col("first_wins")).otherwise(F.col("second_wins")).alias("home_wins"), "draws",
        F.when(first_at_home, F.col("second_wins")).otherwise(F.col("first_wins")).alias("away_wins"), "last_meeting")
