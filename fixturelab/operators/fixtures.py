"""Fixture listings: division filters, the as-of cut and the current row per fixture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.functions.dates import parse_day_first_date

# A fixture is identified by these exact strings (a trailing space makes another fixture).
FIXTURE_KEY = ("div", "match_date", "home_team", "away_team")


def fixtures_in_divisions(fixtures: DataFrame, divisions: DataFrame, countries: list[str]) -> DataFrame:
    """Listings whose division belongs to one of the named countries (semi join, rows unchanged)."""
    if not countries:
        return fixtures.limit(0)
    chosen = divisions.where(F.col("country").isin(list(countries))).select("div").distinct()
    return fixtures.join(chosen, "div", "left_semi").select(*fixtures.columns)


def upcoming_fixtures(fixtures: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Listings dated on or after ``as_of`` (never the machine clock), with the parsed ``date``."""
    as_of_date = F.to_date(F.lit(str(as_of)))
    return (fixtures.withColumn("date", parse_day_first_date(F.col("match_date")))
            .where(F.col("date") >= as_of_date))


def current_fixtures(listings: DataFrame, key: tuple[str, ...] = FIXTURE_KEY) -> DataFrame:
    """One row per fixture key: the listing with the greatest (listed_at, fixture_id), unchanged.

    ``max_by`` over the whole row is an aggregate with a partial map-side step, so a fixture
    listed in many snapshots is reduced before the shuffle.  The result does not depend on the
    order or grouping in which listings arrive, which makes re-applying a batch harmless.
    """
    cols = listings.columns
    latest = listings.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("listed_at", "fixture_id")).alias("__row"))
    return latest.select(*[F.col("__row")[c].alias(c) for c in cols])


def merge_listings(current: DataFrame, incoming: DataFrame, key: tuple[str, ...] = FIXTURE_KEY) -> DataFrame:
    """Merge a batch of listings into a current-fixtures table keyed by ``key``."""
    return current_fixtures(current.unionByName(incoming), key)
