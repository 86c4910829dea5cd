"""One stored table of results per country, kept current as season and all-seasons files land again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.functions.dates import parse_day_first_date
from fixturelab.functions.numbers import whole_number
from fixturelab.sources import sinks
from fixturelab.sources.landed import SEASON_FILE_PATTERN, field, file_lines, latest_landings

# Path of an all-seasons file: country / full.csv
ALL_SEASONS_PATTERN = r"^([^/]+)/full\.csv$"

# Match fields with their header in season files and in all-seasons files.
MATCH_FIELDS = (("match_date", "Date", "Date"), ("home_team", "HomeTeam", "Home"), ("away_team", "AwayTeam", "Away"),
                ("home_goals", "FTHG", "HG"), ("away_goals", "FTAG", "AG"), ("full_time_result", "FTR", "Res"))

RESULT_COLUMNS = ("path", "line_no", "country", "league", "season", "match_date", "home_team", "away_team", "home_goals",
                  "away_goals", "full_time_result")
STORED = ("line_no int, league string, season string, match_date date, home_team string, away_team string, home_goals bigint, "
          "away_goals bigint, full_time_result string, source_fields array<struct<name: string, value: string>>, "
          "country string, path string")
PARTITIONS = ("country", "path")


def short_season(text: Column) -> Column:
    """'2012/2013' as '12_13'; other text stays."""
    return F.regexp_replace(text, r"^[0-9]{2}([0-9]{2})/[0-9]{2}([0-9]{2})\z", "$1_$2")


def result_lines(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed results of the newest landing of every season and all-seasons file, and the lines with more
    fields than their header, which are set aside.

    Every column of the file stays in ``source_fields``.  Each file also has a line 0 without any
    value, so that a file whose lines are all gone still replaces what it gave before.
    """
    whole = F.col("path").rlike(ALL_SEASONS_PATTERN)
    files = latest_landings(landed.where(whole | F.col("path").rlike(SEASON_FILE_PATTERN)))
    lines = file_lines(files).where("line_no > 1")
    too_long = F.size("fields") > F.size("header")
    found = lines.where(~too_long).select(
        "path", "line_no", F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value")).alias("source_fields"),
        F.when(whole, field("League")).otherwise(F.split_part("path", F.lit("/"), F.lit(2))).alias("league"),
        F.when(whole, short_season(field("Season"))).otherwise(F.regexp_extract("path", SEASON_FILE_PATTERN, 3)).alias("season"),
        *[F.when(whole, field(full)).otherwise(field(season)).alias(name) for name, season, full in MATCH_FIELDS])
    typed = found.where(F.coalesce(*[name for name, *_ in MATCH_FIELDS]).isNotNull()).withColumns({
        "match_date": parse_day_first_date(F.col("match_date")), "home_goals": whole_number(F.col("home_goals")),
        "away_goals": whole_number(F.col("away_goals"))})
    marks = files.select("path", F.lit(0).alias("line_no"))
    rows = typed.unionByName(marks, allowMissingColumns=True).withColumn("country", F.split_part("path", F.lit("/"), F.lit(1)))
    return rows, lines.where(too_long).select("path", "file_id", "line_no", "line")


def land_results(landed: DataFrame, store: str, rejected_path: str) -> None:
    """Put landed files into the country tables at ``store``; each replaces its path's rows and no others.

    Batches of files must come in the order in which they landed.
    """
    rows, rejected = result_lines(landed)
    sinks.write_table(rejected, rejected_path)
    sinks.write_partitioned(rows, store, PARTITIONS)


def stored_results(spark: SparkSession, store: str, country: str | None = None) -> DataFrame:
    """The results of one country's table, whose folder alone is read then, or of all."""
    rows = spark.read.schema(STORED).parquet(store).where("line_no > 0")
    return rows if country is None else rows.where(F.col("country") == country)
