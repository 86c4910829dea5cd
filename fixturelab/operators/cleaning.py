"""Typing raw result rows: dates, whole-number counts, odds summaries and the newest-first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.functions.dates import parse_day_first_date
from fixturelab.functions.numbers import whole_number
from fixturelab.operators.odds import OUTCOMES, Bookmaker, with_odds_summary

# Count columns of a results row that become nullable integers.
COUNT_COLUMNS = (
    "home_goals", "away_goals", "home_shots", "away_shots",
    "home_shots_on_target", "away_shots_on_target", "home_reds", "away_reds",
)

# Columns of a typed match, in output order.
CLEAN_COLUMNS = (
    "match_id", "div", "match_date", "home_team", "away_team", "home_goals", "away_goals",
    "full_time_result", "home_shots", "away_shots", "home_shots_on_target", "away_shots_on_target",
    "home_reds", "away_reds", "div_name", "season",
    "AVG_BETH", "AVG_BETD", "AVG_BETA", "MAX_BETH", "MAX_BETD", "MAX_BETA",
    "MAX_BETH_COMP", "MAX_BETD_COMP", "MAX_BETA_COMP",
)


def parse_match_dates(matches: DataFrame) -> DataFrame:
    """match_id, the raw match_date text and its parsed date."""
    return matches.select("match_id", "match_date", parse_day_first_date(F.col("match_date")).alias("date"))


def cast_match_counts(matches: DataFrame) -> DataFrame:
    """match_id and every count column as a nullable whole number."""
    return matches.select("match_id", *[
        (whole_number(F.col(c)) if c in matches.columns else F.lit(None).cast("bigint")).alias(c)
        for c in COUNT_COLUMNS
    ])


def select_present(df: DataFrame, wanted: list[str] | tuple[str, ...]) -> DataFrame:
    """Project the wanted columns in order, skipping any the table does not have."""
    return df.select(*[c for c in wanted if c in df.columns])


def typed_matches(raw: DataFrame, bookmakers: list[Bookmaker], with_counts: bool = True) -> DataFrame:
    """Raw result (or fixture) rows to typed matches, one output row per input row.

    Nothing is deduplicated and team names are passed through unchanged.  Every step is a
    per-row expression, so this stage is a single narrow projection over the scan.
    """
    def maybe(c: str, expr=None):
        if c in raw.columns:
            return (expr if expr is not None else F.col(c)).alias(c)
        return F.lit(None).cast("string").alias(c)

    cols = [
        F.col("match_id"), maybe("div"),
        parse_day_first_date(F.col("match_date")).alias("match_date") if "match_date" in raw.columns
        else F.lit(None).cast("date").alias("match_date"),
        maybe("home_team"), maybe("away_team"),
    ]
    for c in COUNT_COLUMNS[:2]:
        cols.append((whole_number(F.col(c)) if with_counts and c in raw.columns else F.lit(None).cast("bigint")).alias(c))
    cols.append(maybe("full_time_result"))
    for c in COUNT_COLUMNS[2:]:
        cols.append((whole_number(F.col(c)) if with_counts and c in raw.columns else F.lit(None).cast("bigint")).alias(c))
    cols += [maybe("div_name"), maybe("season")]
    odds_cols = [f"{k}{o}" for k in ("AVG_BET", "MAX_BET") for o in OUTCOMES] + [f"MAX_BET{o}_COMP" for o in OUTCOMES]
    return with_odds_summary(raw.select(*cols, *_price_columns(bookmakers)), bookmakers).select(
        *[c for c in CLEAN_COLUMNS if c not in odds_cols], *odds_cols)


def _price_columns(bookmakers: list[Bookmaker]) -> list[str]:
    return sorted({c for b in bookmakers for c in (b.home, b.draw, b.away)})


def newest_first(df: DataFrame, date_col: str = "match_date", id_col: str = "match_id") -> DataFrame:
    """Order by date descending with null dates last, then id descending (a total order)."""
    return df.orderBy(F.col(date_col).desc_nulls_last(), F.col(id_col).desc())


def clean_matches(raw: DataFrame, bookmakers: list[Bookmaker], ordered: bool = True) -> DataFrame:
    """Typed matches with average and best odds; newest first when ``ordered``.

    Raw rows are sorted by their parsed date before they are typed: finding the ranges of a sort
    reads its input an extra time, which then costs a date and not the odds of every row.
    """
    if not ordered:
        return typed_matches(raw, bookmakers)
    wanted = {"match_id", "div", "match_date", "home_team", "away_team", "full_time_result", "div_name", "season",
              *COUNT_COLUMNS, *_price_columns(bookmakers)}
    dated = select_present(raw, sorted(wanted)).withColumn("__date", parse_day_first_date(F.col("match_date")))
    return typed_matches(newest_first(dated, "__date"), bookmakers)


def encode_outcome(matches: DataFrame, result_col: str = "full_time_result") -> DataFrame:
    """Fixed class numbers for results: away win 0, draw 1, home win 2, anything else null."""
    return matches.select("match_id", result_col, outcome_label(F.col(result_col)).alias("label"))


def outcome_label(result):
    return (F.when(result == "A", F.lit(0)).when(result == "D", F.lit(1))
            .when(result == "H", F.lit(2)).cast("int"))


def empty_columns_per_file(matches: DataFrame, group_col: str = "source_file",
                           skip: tuple[str, ...] = ("match_id", "source_file", "div", "div_name",
                                                    "season", "ingested_at")) -> DataFrame:
    """For each file, the raw columns that are null in every one of its rows.

    One grouped aggregate with a partial (map-side) stage: each column contributes a single
    ``count`` per file, so a very large file is combined before the shuffle.
    """
    examined = [c for c in matches.columns if c not in skip and c != group_col]
    counts = matches.groupBy(group_col).agg(*[F.count(F.col(c)).alias(c) for c in examined])
    stack = ", ".join(f"'{c}', `{c}`" for c in examined)
    return (
        counts.selectExpr(group_col, f"stack({len(examined)}, {stack}) as (column_name, filled)")
        .where(F.col("filled") == 0)
        .select(F.col(group_col).alias("source_file"), "column_name")
    )


def drop_blank_rows(df: DataFrame, data_columns: list[str] | None = None) -> DataFrame:
    """Drop rows whose data columns are all null (before provenance columns are added)."""
    return df.na.drop(how="all", subset=data_columns or df.columns)


def drop_empty_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop columns that are null in every row.  One aggregate counts every column at once and
    only that single row of counts reaches the driver."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] > 0 or c in keep])


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the mapping's source columns in order, renamed; sources the table lacks are skipped."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items() if src in df.columns])
