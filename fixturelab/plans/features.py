"""Jobs building the model tables: played matches with features, and upcoming fixtures likewise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.operators import cleaning, features, fixtures, geo, odds
from fixturelab.plans.fixtures import DEFAULT_AS_OF
from fixturelab.plans.results import typed_results
from fixturelab.session import compile_wide_rows, shared_dir
from fixturelab.sources.sinks import write_table
from fixturelab.sources.tables import read_table


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.place_coordinates(read_table(spark, data_dir, "team_places"), read_table(spark, data_dir, "places"))


def training_table(spark: SparkSession, data_dir: str, countries: list[str] | None = None,
                   seasons: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every stored result row with odds summaries and its two sides' features as of its date.

    Columns: match_id, date, div, home_team, away_team, FTR, the nine odds columns and the 31
    numeric features (``HT_*``, ``AT_*``, ``AT_DT``), and any columns of typed results in ``keep``.
    Repeats stay.  ``countries`` and ``seasons`` (such as '24_25') restrict the rows and with them
    the games that count as history; which bookmaker comes first is decided over all results.

    Typed results are stored first: they are history, the days to look back from and the rows
    themselves, and reading the odds text is most of the work.
    """
    compile_wide_rows(spark)
    typed = typed_results(spark, data_dir)
    if countries is not None:
        typed = fixtures.fixtures_in_divisions(typed, read_table(spark, data_dir, "divisions"), countries)
    if seasons is not None:
        typed = typed.where(F.col("season").isin(seasons))
    typed = write_table(typed, shared_dir(spark, "typed-results"))
    history = typed.where(F.col("match_date").isNotNull())
    featured = features.match_features(typed, history, _locations(spark, data_dir))
    return features.model_table(featured, keep=keep)


def prediction_table(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     countries: list[str] | None = None) -> DataFrame:
    """Current listing of every fixture dated on or after ``as_of`` with odds summaries and features.

    Fixtures never count as history; form comes from the stored results only.  ``countries``
    restricts the fixtures to those countries' divisions.
    """
    compile_wide_rows(spark)
    listings = read_table(spark, data_dir, "fixture_rows")
    if countries is not None:
        listings = fixtures.fixtures_in_divisions(listings, read_table(spark, data_dir, "divisions"), countries)
    current = fixtures.upcoming_fixtures(fixtures.current_fixtures(listings), as_of).drop("date")
    bookmakers = odds.usable_bookmakers(current, read_table(spark, data_dir, "odds_dictionary"))
    typed = cleaning.typed_matches(current.withColumnRenamed("fixture_id", "match_id"), bookmakers, with_counts=False)
    history = write_table(typed_results(spark, data_dir, with_odds=False).where(F.col("match_date").isNotNull()),
                          shared_dir(spark, "typed-results"))
    featured = features.match_features(typed, history, _locations(spark, data_dir), few_dates=True)
    return features.model_table(featured, result_col=None).withColumnRenamed("match_id", "fixture_id")
