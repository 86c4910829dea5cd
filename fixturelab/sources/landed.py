"""Headed CSV files landed as bytes in storage: decoding, line checks and header-bound scans.

A landed file is one row with its whole content.  Decoding, splitting into lines and binding
fields to header names are SQL expressions on that row; ``posexplode`` then spreads lines into
rows.  Files with different column orders bind correctly because every line is bound by the
header of its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Path of a season file: country / division name / yy_yy.csv
SEASON_FILE_PATTERN = r"^([^/]+)/([^/]+)/([0-9]{2}_[0-9]{2})\.csv$"

# Default columns read from an all-seasons file.
FULL_FILE_COLUMNS = ("Country", "League", "Season", "Date", "Time", "Home", "Away", "HG", "AG", "Res",
                     "PSCH", "PSCD", "PSCA")

# Season-file header names and the result-table names they are stored under.
SEASON_FILE_COLUMNS = (
    ("Div", "div"), ("Date", "match_date"), ("HomeTeam", "home_team"), ("AwayTeam", "away_team"),
    ("FTHG", "home_goals"), ("FTAG", "away_goals"), ("FTR", "full_time_result"), ("HR", "home_reds"),
    ("AR", "away_reds"), ("B365H", "odds_b365_h"), ("B365D", "odds_b365_d"), ("B365A", "odds_b365_a"),
)

SEASON_FILE_COLUMNS_OUT = tuple(dst for _, dst in SEASON_FILE_COLUMNS)


def latest_landings(landed: DataFrame) -> DataFrame:
    """The newest landing of each path (greatest landed_at, then file_id)."""
    latest = landed.groupBy("path").agg(
        F.max_by(F.struct("file_id", "landed_at"), F.struct("landed_at", "file_id")).alias("__l"))
    return landed.join(latest.select("path", F.col("__l.file_id").alias("file_id")), ["path", "file_id"], "left_semi")


def encoding(content: Column) -> Column:
    """'utf-8' when the bytes are valid UTF-8 (a byte-order mark allowed), else 'latin-1'."""
    return F.when(F.is_valid_utf8(content.cast("string")), F.lit("utf-8")).otherwise(F.lit("latin-1"))


def decoded_text(content: Column) -> Column:
    """The file's text: UTF-8 when valid, else Latin-1; a leading byte-order mark is dropped."""
    text = F.when(F.is_valid_utf8(content.cast("string")), content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^﻿", "")


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: path, file_id, line_no (1 = header), line, header fields, fields.

    Lines end in LF or CRLF; an empty remainder after the last line end is not a line.
    """
    text = decoded_text(F.col("content"))
    with_lines = files.select("path", "file_id", encoding(F.col("content")).alias("encoding"),
                              F.split(text, r"\r?\n", -1).alias("__lines"))
    trimmed = F.when(F.element_at(F.col("__lines"), -1) == "",
                     F.slice(F.col("__lines"), 1, F.size(F.col("__lines")) - 1)).otherwise(F.col("__lines"))
    return (
        with_lines.select("path", "file_id", "encoding", trimmed.alias("__lines"))
        .select("path", "file_id", "encoding",
                F.split(F.element_at(F.col("__lines"), 1), ",", -1).alias("header"),
                F.posexplode("__lines").alias("__pos", "line"))
        .select("path", "file_id", "encoding", "header", (F.col("__pos") + 1).cast("int").alias("line_no"), "line",
                F.split(F.col("line"), ",", -1).alias("fields"))
    )


def field(name: str) -> Column:
    """A line's value under a header name; null if it is empty or missing."""
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    value = F.when((idx > 0) & (idx <= F.size("fields")), F.element_at(F.col("fields"), F.greatest(idx, F.lit(1))))
    return F.nullif(value, F.lit(""))


def bind_columns(lines: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Data lines bound to wanted header names; long lines and all-null lines are left out."""
    data = lines.where((F.col("line_no") > 1) & (F.size("fields") <= F.size("header")))
    bound = data.select("path", "line_no", *[field(src).alias(dst) for src, dst in columns])
    any_value = F.lit(False)
    for _, dst in columns:
        any_value = any_value | F.col(dst).isNotNull()
    return bound.where(any_value)


def csv_scan(landed: DataFrame, path: str, columns: list[str] | tuple[str, ...] = FULL_FILE_COLUMNS) -> DataFrame:
    """Read the latest landing of one path as strings bound by header name."""
    files = latest_landings(landed.where(F.col("path") == path))
    return bind_columns(file_lines(files), [(c, c) for c in columns])


def csv_tree_scan(landed: DataFrame, columns: tuple[tuple[str, str], ...] = SEASON_FILE_COLUMNS) -> DataFrame:
    """All latest season files in one table, tagged with country, division name and season."""
    files = latest_landings(landed.where(F.col("path").rlike(SEASON_FILE_PATTERN)))
    bound = bind_columns(file_lines(files), list(columns))
    return bound.select(
        "*",
        F.regexp_extract("path", SEASON_FILE_PATTERN, 1).alias("country"),
        F.regexp_extract("path", SEASON_FILE_PATTERN, 2).alias("div_name"),
        F.regexp_extract("path", SEASON_FILE_PATTERN, 3).alias("season"),
    )


def line_report(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, rejected): per latest file its encoding and kept, blank and long line counts,
    and the rejected long lines with path and line number."""
    latest = latest_landings(landed)
    lines = file_lines(latest)
    data = lines.where(F.col("line_no") > 1)
    is_long = F.size("fields") > F.size("header")
    is_blank = ~is_long & F.forall("fields", lambda f: f == "")
    # From the files themselves, as an empty one has no line.
    files = latest.select("path", "file_id", encoding(F.col("content")).alias("encoding"))
    counts = data.groupBy("path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(is_long, 1)).alias("long_lines"),
        F.count(F.when(is_blank, 1)).alias("blank_lines"),
    )
    report = files.join(counts, "path", "left").select(
        "path", "file_id", "encoding",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("long_lines", F.lit(0))
         - F.coalesce("blank_lines", F.lit(0))).cast("bigint").alias("kept_lines"),
        F.coalesce("long_lines", F.lit(0)).cast("bigint").alias("long_lines"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
    )
    rejected = data.where(is_long).select("path", "file_id", "line_no", "line")
    return report, rejected
