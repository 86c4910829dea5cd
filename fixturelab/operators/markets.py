"""How well probabilities and prices hold up: reliability by probability, and bookmakers compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelab.operators.fixtures import FIXTURE_KEY
from fixturelab.operators.odds import Bookmaker, quote_array, with_odds_summary

OUTCOME_PROBABILITIES = {"A": "p_away", "D": "p_draw", "H": "p_home"}


def probability_bin(p):
    """The first decimal of a probability rounded to four; 1 falls in 9."""
    return F.least(F.floor(F.round(p, 4).cast("decimal(9,4)") * 10), F.lit(9)).cast("int")


def calibration_report(scored: DataFrame) -> DataFrame:
    """Per model version, source and bin: predictions, their mean probability and how many came true.

    ``scored`` has logged probabilities, average odds and results.  Source 'market' is what the odds
    imply, freed of the bookmakers' margin by dividing by the sum over the three outcomes.  Matches
    without all three prices are left out of both sources.
    """
    prices = {o: F.col(f"AVG_BET{o}") for o in OUTCOME_PROBABILITIES}
    priced = scored.where(F.least(*prices.values()) > 0).where(" and ".join(f"AVG_BET{o} is not null" for o in prices))
    implied = {o: 1 / p for o, p in prices.items()}
    whole = implied["A"] + implied["D"] + implied["H"]
    cases = [F.struct(F.lit(source).alias("source"), p.alias("p"), (F.col("full_time_result") == o).cast("double").alias("true"))
             for o, column in OUTCOME_PROBABILITIES.items()
             for source, p in (("model", F.col(column)), ("market", implied[o] / whole))]
    return priced.select("model_version", F.inline(F.array(*cases))).groupBy(
        "model_version", "source", probability_bin(F.col("p")).alias("bin")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("p").alias("mean_probability"), F.avg("true").alias("actual_rate"))


def bookmaker_comparison(matches: DataFrame, bookmakers: list[Bookmaker], names: DataFrame) -> DataFrame:
    """Per bookmaker and season: matches priced, margin kept and share of best prices.

    Only complete quotes with prices above 0 count, but a best price may come from any usable quote.
    A best price that several bookmakers offer counts for each.  ``names`` has ``code`` and ``name``.
    """
    quotes = matches.select("match_id", "season", quote_array(bookmakers).alias("quotes"))
    best = quotes.select("match_id", "season", "quotes", *[F.array_max(F.col(f"quotes.{o}")).alias(f"best_{o}") for o in "hda"])

    def rated(q):
        hits = sum(((q[o] == F.col(f"best_{o}")).cast("int") for o in "hda"), F.lit(0))
        return F.struct(q["bookmaker"].alias("bookmaker"), (1 / q["h"] + 1 / q["d"] + 1 / q["a"] - 1).alias("margin"), hits.alias("hits"))

    complete = F.filter("quotes", lambda q: (q["h"] > 0) & (q["d"] > 0) & (q["a"] > 0))
    # Copies of a match are combined first; an entry without a bookmaker stands for the match itself.
    match = F.array(F.struct(F.lit(None).cast("string").alias("bookmaker"), F.lit(None).cast("double").alias("margin"), F.lit(0).alias("hits")))
    one = best.select("match_id", "season", F.concat(F.transform(complete, rated), match).alias("entries")).groupBy("match_id").agg(
        F.any_value("season").alias("season"), F.any_value("entries").alias("entries"))
    per_season = one.select("season", F.inline("entries")).groupBy("season", "bookmaker").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("margin").alias("mean_margin"), F.sum("hits").alias("hits"))
    total = F.max(F.when(F.col("bookmaker").isNull(), F.col("quotes"))).over(Window.partitionBy("season"))
    named = per_season.withColumn("matches", total).where(F.col("bookmaker").isNotNull()).join(
        names.select(F.col("code").alias("bookmaker"), "name"), "bookmaker", "left")
    return named.select("bookmaker", "season", F.coalesce("name", "bookmaker").alias("name"), "quotes",
                        (F.col("quotes") / F.col("matches")).alias("coverage"), "mean_margin",
                        (F.col("hits") / (3 * F.col("quotes"))).alias("best_share"))


def odds_movement(listings: DataFrame, bookmakers: list[Bookmaker]) -> DataFrame:
    """Per fixture and outcome, how the market price moved from the first listing to the last.

    The market price is the average over bookmakers.  Listings without one are skipped for that
    outcome.  The best price is the highest that any listing had, with the bookmaker's column and the
    time at which it was first on offer.  Every listing is reduced before the shuffle.
    """
    prices = sorted({c for b in bookmakers for c in (b.home, b.draw, b.away)})
    summed = with_odds_summary(listings.select(*FIXTURE_KEY, "listed_at", "fixture_id", *prices), bookmakers)
    outcomes = F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(f"AVG_BET{o}").alias("market"), F.col(f"MAX_BET{o}").alias("top"),
                 F.col(f"MAX_BET{o}_COMP").alias("top_column")) for o in "HDA"]))
    time = F.struct("listed_at", "fixture_id")
    # Of equal prices, the earliest listing is the greatest.
    earliest_top = F.struct("top", -F.unix_micros("listed_at"), -F.col("fixture_id"))
    moved = summed.select(*FIXTURE_KEY, "listed_at", "fixture_id", outcomes).where(F.col("market").isNotNull()).groupBy(
        *FIXTURE_KEY, "outcome").agg(
        F.count(F.lit(1)).alias("listings"), F.min_by("market", time).alias("first_price"), F.max_by("market", time).alias("last_price"),
        F.max_by(F.struct("top", "top_column", "listed_at"), earliest_top).alias("best"))
    change = F.when(F.col("first_price") != 0, F.col("last_price") / F.col("first_price") - 1)
    return moved.select(*FIXTURE_KEY, "outcome", "listings", "first_price", "last_price", change.alias("movement"),
                        F.col("best.top").alias("best_price"), F.col("best.top_column").alias("best_column"),
                        F.col("best.listed_at").alias("best_listed_at"))
