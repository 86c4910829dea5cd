"""What is wrong with loaded result rows: counts per source file, and reasons per match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.functions.dates import parse_day_first_date
from fixturelab.functions.numbers import is_decimal_text, whole_number
from fixturelab.operators.cleaning import COUNT_COLUMNS

FIXTURE_KEY = ["div", "match_date", "home_team", "away_team"]
REASONS = ("undated", "unresolved", "contradictory")


def examined_matches(matches: DataFrame) -> DataFrame:
    """Each match of a source file once, with its number of rows and what is wrong with it.

    ``reasons`` lists why it can serve neither as history nor for a backtest.  An unreadable count or
    price is text that does not give a number.
    """
    result = F.col("full_time_result")
    home, away = (whole_number(F.col(c)) for c in COUNT_COLUMNS[:2])
    resolved = F.coalesce(result.isin("H", "D", "A"), F.lit(False))
    from_goals = F.when(home > away, "H").when(home < away, "A").when(home == away, "D")
    wrong = {"undated": parse_day_first_date(F.col("match_date")).isNull(), "unresolved": ~resolved,
             "contradictory": resolved & F.coalesce(result != from_goals, F.lit(False))}
    reasons = F.array_compact(F.array(*[F.when(wrong[r], F.lit(r)) for r in REASONS]))

    def bad(columns, readable):
        tests = [(F.col(c).isNotNull() & ~readable(F.col(c))).cast("int") for c in columns]
        return F.aggregate(F.array(*tests), F.lit(0), lambda total, x: total + x) if tests else F.lit(0)

    counts = bad([c for c in COUNT_COLUMNS if c in matches.columns], lambda c: whole_number(c).isNotNull())
    prices = bad([c for c in matches.columns if c.startswith("odds_")], is_decimal_text)
    rows = matches.select("source_file", "match_id", *FIXTURE_KEY, "full_time_result", *COUNT_COLUMNS[:2],
                          reasons.alias("reasons"), counts.alias("bad_counts"), prices.alias("bad_prices"))
    kept = [c for c in rows.columns if c not in ("source_file", "match_id")]
    return rows.groupBy("source_file", "match_id").agg(F.count(F.lit(1)).alias("rows"), *[F.any_value(c).alias(c) for c in kept])


def shared_keys(examined: DataFrame) -> DataFrame:
    """Division, date text and teams that occur under more than one match id: corrections or second meetings."""
    ids = examined.where(F.col("match_date").isNotNull()).groupBy(*FIXTURE_KEY).agg(
        F.min("match_id").alias("first"), F.max("match_id").alias("last"))
    return ids.where(F.col("first") != F.col("last")).select(*FIXTURE_KEY)


def file_report(examined: DataFrame) -> DataFrame:
    """Per source file, its rows, repeated rows and the matches or values with each fault."""
    flagged = examined.join(shared_keys(examined).withColumn("shared", F.lit(True)), FIXTURE_KEY, "left")
    return flagged.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"), (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS],
        F.sum("bad_counts").alias("bad_counts"), F.sum("bad_prices").alias("bad_prices"), F.count_if("shared").alias("shared_keys"))


def unusable_matches(examined: DataFrame) -> DataFrame:
    """The matches with at least one reason, for a quarantine table."""
    return examined.where(F.size("reasons") > 0).select("source_file", "match_id", *FIXTURE_KEY, "full_time_result",
                                                        *COUNT_COLUMNS[:2], "reasons")
