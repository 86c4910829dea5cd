"""Jobs over stored result rows: typing, odds coverage, quotes, average and best prices.

Each job takes a session and the folder holding the stored tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.operators import cleaning, odds
from fixturelab.sources.tables import read_table


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_rows")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "odds_dictionary")


def result_bookmakers(spark: SparkSession, data_dir: str) -> list[odds.Bookmaker]:
    """Usable bookmakers of the stored results in priority order (one small aggregate job)."""
    return odds.usable_bookmakers(_results(spark, data_dir), _dictionary(spark, data_dir))


def typed_results(spark: SparkSession, data_dir: str, with_odds: bool = True) -> DataFrame:
    """Typed result rows, unordered; without odds when a caller needs only scores and dates."""
    bookmakers = result_bookmakers(spark, data_dir) if with_odds else []
    return cleaning.typed_matches(_results(spark, data_dir), bookmakers)


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first match dates with two- or four-digit years; unreadable text gives null."""
    return cleaning.parse_match_dates(_results(spark, data_dir))


def cast_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal, shot and red-card count text as nullable whole numbers."""
    return cleaning.cast_match_counts(_results(spark, data_dir))


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary odds columns present in the results and the nulls in each."""
    return odds.odds_coverage(_results(spark, data_dir), _dictionary(spark, data_dir))


def bookmaker_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookmakers with all three price columns, ranked by missing home prices."""
    return odds.bookmaker_priority(odds_coverage(spark, data_dir)).select("bookmaker", "home_nulls", "priority")


def match_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable (match, bookmaker) price triples; copies of a match count once."""
    return odds.match_quotes(_results(spark, data_dir), result_bookmakers(spark, data_dir))


def _per_match(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Odds summary per match; rows with one match_id are copies, and are combined once summarised."""
    summary = odds.with_odds_summary(_results(spark, data_dir), result_bookmakers(spark, data_dir))
    return summary.select("match_id", *columns).distinct()


def average_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, the mean usable price per outcome, rounded half up to two decimals."""
    return _per_match(spark, data_dir, ["AVG_BETH", "AVG_BETD", "AVG_BETA"])


def best_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, the top price per outcome and the column that offered it."""
    return _per_match(spark, data_dir, ["MAX_BETH", "MAX_BETD", "MAX_BETA",
                                        "MAX_BETH_COMP", "MAX_BETD_COMP", "MAX_BETA_COMP"])


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed matches with average and best odds, newest first."""
    return cleaning.clean_matches(_results(spark, data_dir), result_bookmakers(spark, data_dir))


def encode_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results as fixed class numbers: away win 0, draw 1, home win 2."""
    raw = _results(spark, data_dir)
    return raw.select("match_id", "full_time_result", cleaning.outcome_label(F.col("full_time_result")).alias("label"))


def empty_columns_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded season file, the raw columns empty in all of its rows."""
    return cleaning.empty_columns_per_file(_results(spark, data_dir))
