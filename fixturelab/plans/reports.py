"""Jobs that report on stored results: league tables, earlier meetings, probabilities, prices and faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.operators import audit, fixtures, league, markets, odds
from fixturelab.operators import team_names as names
from fixturelab.plans.betting import bookmaker_display, picked_scores
from fixturelab.plans.fixtures import DEFAULT_AS_OF
from fixturelab.plans.results import result_bookmakers, typed_results
from fixturelab.session import shared_dir
from fixturelab.sources.sinks import write_table
from fixturelab.sources.tables import read_table


def league_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's league position before each of its match days, and its change since the one before."""
    return league.league_positions(typed_results(spark, data_dir, with_odds=False))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier meetings of every match's two teams, as they stood before that day."""
    return league.head_to_head(typed_results(spark, data_dir, with_odds=False))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often logged probabilities come true, beside those that average odds imply."""
    return markets.calibration_report(picked_scores(spark, data_dir).where(F.col("full_time_result").isNotNull()))


def bookmaker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bookmaker's coverage, margin and share of best prices, season by season."""
    return markets.bookmaker_comparison(read_table(spark, data_dir, "match_rows"), result_bookmakers(spark, data_dir),
                                        bookmaker_display(spark, data_dir))


def results_audit(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Faults per loaded season file.  Matches that serve neither as history nor for a backtest are
    written to ``quarantine_path`` with their reasons."""
    examined = write_table(audit.examined_matches(read_table(spark, data_dir, "match_rows")), shared_dir(spark, "examined-matches"))
    write_table(audit.unusable_matches(examined), quarantine_path or shared_dir(spark, "unusable-matches"))
    return audit.file_report(examined)


def odds_movement(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How the prices of every listed fixture moved, past fixtures included.

    Of bookmakers with equal prices, the one named is the one that predictions as of ``as_of`` name.
    """
    listings = read_table(spark, data_dir, "fixture_rows")
    upcoming = fixtures.upcoming_fixtures(fixtures.current_fixtures(listings), as_of)
    return markets.odds_movement(listings, odds.usable_bookmakers(upcoming, read_table(spark, data_dir, "odds_dictionary")))


def team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a team in results, fixtures and places, with the team's main spelling."""
    return names.team_names(read_table(spark, data_dir, "match_rows", ["match_id", "home_team", "away_team"]),
                            read_table(spark, data_dir, "fixture_rows", ["home_team", "away_team"]),
                            read_table(spark, data_dir, "team_places", ["team"]))
