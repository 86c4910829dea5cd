"""Spellings of team names: which of them mean the same team, and which one is in use."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """A name with composed characters, in lower case and with single blanks; accents count.

    Spark has no function that composes characters, so this runs in Python; send distinct names only.
    """

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else " ".join(unicodedata.normalize("NFC", n).lower().split())
                         for n in names.to_pylist()], pa.string())

    return plain(name)


def team_names(matches: DataFrame, fixtures: DataFrame, places: DataFrame) -> DataFrame:
    """Every exact spelling of a team with its ``main_spelling``: the one with most games, then the smallest.

    ``games`` counts a match once however often it is stored, ``fixtures`` every listing, and
    ``located`` tells whether ``places`` has exactly this spelling.
    """
    sides = F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team")
    none = F.lit(0).cast("long")
    played = (matches.select("match_id", sides).distinct().groupBy("team")
              .agg(F.count(F.lit(1)).alias("games")).select("team", "games", none.alias("fixtures"), F.lit(False).alias("located")))
    listed = (fixtures.select(sides).groupBy("team").agg(F.count(F.lit(1)).alias("fixtures"))
              .select("team", none.alias("games"), "fixtures", F.lit(False).alias("located")))
    placed = places.select("team", none.alias("games"), none.alias("fixtures"), F.lit(True).alias("located"))
    spellings = played.union(listed).union(placed).where(F.col("team").isNotNull()).groupBy("team").agg(
        F.sum("games").alias("games"), F.sum("fixtures").alias("fixtures"), F.max("located").alias("located"))
    best = Window.partitionBy("plain").orderBy(F.col("games").desc(), "team")
    return spellings.withColumn("plain", plain_name(F.col("team"))).select(
        "team", F.first("team").over(best).alias("main_spelling"), "games", "fixtures", "located")
