"""Team locations from alias and gazetteer tables, and great-circle travel distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.functions.geo import great_circle_km


def team_locations(teams: DataFrame, team_places: DataFrame, places: DataFrame) -> DataFrame:
    """Each team (column ``team``) with its place and coordinates; exact string matches only.

    Both lookups are equi-joins; adaptive execution broadcasts them when their measured size is
    small and falls back to a shuffled join otherwise.
    """
    return (
        teams.join(team_places.select("team", "place"), "team", "left")
        .join(places.select("place", "lat", "lon"), "place", "left")
        .select("team", "place", "lat", "lon")
    )


def place_coordinates(team_places: DataFrame, places: DataFrame) -> DataFrame:
    """(team, place, lat, lon) for every aliased team; enough to locate any team by equi-join."""
    return team_places.select("team", "place").join(places.select("place", "lat", "lon"), "place", "left").select(
        "team", "place", "lat", "lon")


def teams_of(matches: DataFrame) -> DataFrame:
    """Distinct team names on either side of ``matches``, unchanged."""
    return (matches.select(F.col("home_team").alias("team"))
            .unionByName(matches.select(F.col("away_team").alias("team"))).distinct())


def travel_distance(pairs: DataFrame, locations: DataFrame) -> DataFrame:
    """Kilometres between the home and away team of each row of ``pairs``; null if either is unknown."""
    home = locations.select(F.col("team").alias("home_team"), F.col("lat").alias("__hlat"), F.col("lon").alias("__hlon"))
    away = locations.select(F.col("team").alias("away_team"), F.col("lat").alias("__alat"), F.col("lon").alias("__alon"))
    return (
        pairs.join(home, "home_team", "left").join(away, "away_team", "left")
        .withColumn("km", great_circle_km(F.col("__hlat"), F.col("__hlon"), F.col("__alat"), F.col("__alon")))
        .drop("__hlat", "__hlon", "__alat", "__alon")
    )
