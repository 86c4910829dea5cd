"""Bookmaker odds: dictionary coverage, bookmaker priority, usable quotes, average and best prices.

Prices sit in wide columns ``odds_<code>_<h|d|a>``.  The coverage and priority steps aggregate a
whole table once (one small result per dictionary line).  Quotes, averages and best prices are
then array expressions across the columns of a single row, so they need no shuffle at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturelab.functions.numbers import is_decimal_text, marked_price, price

OUTCOMES = ("H", "D", "A")


@dataclass(frozen=True)
class Bookmaker:
    """A usable bookmaker: its code, rank (1 = preferred) and its home, draw and away columns."""

    code: str
    priority: int
    home: str
    draw: str
    away: str

    def column(self, outcome: str) -> str:
        return {"H": self.home, "D": self.draw, "A": self.away}[outcome]


def dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """Split odds dictionary lines ``<key> = <description>`` into key, bookmaker, outcome and name.

    bookmaker is the key's part between ``odds_`` and its last ``_`` upper-cased; outcome is the
    key's last character upper-cased; name is the description's text before `` home win odds``.
    """
    key = F.substring_index(F.col("line"), " = ", 1)
    description = F.expr("substring(line, instr(line, ' = ') + 3)")
    return dictionary.select(
        F.col("line_no").cast("int").alias("line_no"),
        key.alias("column_name"),
        F.upper(F.regexp_extract(key, r"^odds_(.*)_[^_]*$", 1)).alias("bookmaker"),
        F.upper(F.substring(key, -1, 1)).alias("outcome"),
        F.when(description.endswith(" home win odds"),
               F.regexp_extract(description, r"^(.*) home win odds$", 1)).alias("home_name"),
    ).where(F.col("line").contains(" = "))


def odds_coverage(matches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary columns present in ``matches`` with the number of null values in each.

    The dictionary is a fixed, small file (three lines per bookmaker), so its keys are read to the
    driver to build one aggregate; ``matches`` is scanned once for all null counts together.
    """
    entries = dictionary_entries(dictionary).where(F.col("column_name").isin(matches.columns))
    present = [r["column_name"] for r in entries.select("column_name").collect()]
    if not present:
        return entries.select(
            "column_name", "bookmaker", "outcome",
            F.lit(0).cast("bigint").alias("nulls"), F.lit(0).cast("bigint").alias("row_count"), "line_no",
        ).limit(0)
    counts = matches.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in present],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in present)
    long = counts.selectExpr("__rows as row_count", f"stack({len(present)}, {stack}) as (column_name, nulls)")
    return (
        entries.join(F.broadcast(long), "column_name")
        .select("column_name", "bookmaker", "outcome", F.col("nulls").cast("bigint"),
                F.col("row_count").cast("bigint"), "line_no")
    )


def bookmaker_priority(coverage: DataFrame) -> DataFrame:
    """Rank bookmakers whose home, draw and away columns all exist by their home-price nulls.

    Ties go to the bookmaker whose home column comes first in the dictionary.  The input has at
    most one row per dictionary line, so the ranking window runs over a tiny table.
    """
    per_bookmaker = coverage.groupBy("bookmaker").agg(
        F.countDistinct("outcome").alias("__outcomes"),
        F.max(F.when(F.col("outcome") == "H", F.col("nulls"))).alias("home_nulls"),
        F.min(F.when(F.col("outcome") == "H", F.col("line_no"))).alias("__home_line"),
        F.max(F.when(F.col("outcome") == "H", F.col("column_name"))).alias("home_column"),
        F.max(F.when(F.col("outcome") == "D", F.col("column_name"))).alias("draw_column"),
        F.max(F.when(F.col("outcome") == "A", F.col("column_name"))).alias("away_column"),
    ).where(
        F.col("home_column").isNotNull() & F.col("draw_column").isNotNull() & F.col("away_column").isNotNull()
    )
    rank = Window.orderBy(F.col("home_nulls").asc(), F.col("__home_line").asc())
    return per_bookmaker.select(
        "bookmaker", F.col("home_nulls").cast("bigint"),
        F.row_number().over(rank).cast("int").alias("priority"),
        "home_column", "draw_column", "away_column",
    )


def ranked_bookmakers(priority: DataFrame) -> list[Bookmaker]:
    """Bring the (dictionary-bounded) priority table to the driver as literals for row expressions."""
    rows = priority.orderBy("priority").collect()
    return [Bookmaker(r["bookmaker"], int(r["priority"]), r["home_column"], r["draw_column"], r["away_column"])
            for r in rows]


def usable_bookmakers(matches: DataFrame, dictionary: DataFrame) -> list[Bookmaker]:
    """Bookmaker priority of ``matches`` computed over the whole table."""
    return ranked_bookmakers(bookmaker_priority(odds_coverage(matches, dictionary)))


def _is_text_price(c: Column) -> Column:
    return c.isNotNull() & ~is_decimal_text(c)


def quote_array(bookmakers: list[Bookmaker]) -> Column:
    """Per row, the usable quotes in priority order as ``array<struct>``.

    A quote is kept when its home price is a number and neither its draw nor away price is
    non-numeric text; a missing draw or away price stays null inside the kept quote.
    """
    quote_type = T.ArrayType(T.StructType([
        T.StructField("bookmaker", T.StringType()), T.StructField("priority", T.IntegerType()),
        T.StructField("h", T.DoubleType()), T.StructField("d", T.DoubleType()), T.StructField("a", T.DoubleType()),
        T.StructField("hcol", T.StringType()), T.StructField("dcol", T.StringType()), T.StructField("acol", T.StringType()),
    ]))
    if not bookmakers:
        return F.array().cast(quote_type)
    quotes = []
    for b in bookmakers:
        h, d, a = F.col(b.home), F.col(b.draw), F.col(b.away)
        keep = is_decimal_text(h) & ~_is_text_price(d) & ~_is_text_price(a)
        quotes.append(F.when(keep, F.struct(
            F.lit(b.code).alias("bookmaker"), F.lit(b.priority).alias("priority"),
            price(h).alias("h"), price(d).alias("d"), price(a).alias("a"),
            F.lit(b.home).alias("hcol"), F.lit(b.draw).alias("dcol"), F.lit(b.away).alias("acol"),
        )))
    return F.filter(F.array(*quotes), lambda q: q.isNotNull()).cast(quote_type)


# Prices are averaged in integer millionths, which is exact for up to six decimals and this size.
PRICE_UNITS = 1_000_000
LARGEST_PLAIN_PRICE = 1e9
# Other prices are summed as decimals.
EXACT_PRICE = "decimal(30,12)"


def mean_price(prices: Column) -> Column:
    """Mean of an array of prices, rounded half up to two decimals; null without any.

    Up to 12 decimals and 18 digits before them count exactly; a larger price gives null.
    """
    n = F.size(prices)

    def whole_units(u: Column) -> Column:
        return F.when(F.abs(u - F.rint(u)) < 1e-6, F.rint(u).try_cast("bigint"))

    # A price that is no whole number of units, or too large to tell, makes the total null.
    units = F.transform(F.transform(prices, lambda p: p * float(PRICE_UNITS)), whole_units)
    total = F.when(F.array_max(prices) < LARGEST_PLAIN_PRICE, F.aggregate(units, F.lit(0).cast("bigint"), lambda a, u: a + u))
    fast = F.floor(total / (n * (PRICE_UNITS // 100)) + 0.5)
    exact = F.aggregate(prices, F.lit(0).cast(EXACT_PRICE), lambda a, p: F.try_add(a, p.try_cast(EXACT_PRICE)).try_cast(EXACT_PRICE))
    # Half up in whole steps: the remainder leaves a number that divides evenly.
    count = n.cast("decimal(5,0)")
    doubled = exact * F.lit(200).cast("decimal(3,0)") + count
    whole = (doubled - doubled % (count * 2)) / (count * 2)
    return F.when(n > 0, F.coalesce(fast, whole.try_cast("bigint")) / 100.0)


def with_odds_summary(df: DataFrame, bookmakers: list[Bookmaker]) -> DataFrame:
    """Add AVG_BETH/D/A (half-up means to 2 decimals), MAX_BETH/D/A and MAX_BET*_COMP.

    A bookmaker's triple counts when its home price is a number and neither other price is
    non-numeric text; missing draw or away prices are skipped per outcome.  Equal best prices go
    to the bookmaker with the smaller priority.

    Each price text is read once, with -1 for text that is no number.  Later projections drop
    unusable triples, take counts, sums and maxima, and name the first column (in priority order)
    that offered each maximum.
    """
    if not bookmakers:
        return df.select("*", *[F.lit(None).cast("double").alias(f"AVG_BET{o}") for o in OUTCOMES],
                         *[F.lit(None).cast("double").alias(f"MAX_BET{o}") for o in OUTCOMES],
                         *[F.lit(None).cast("string").alias(f"MAX_BET{o}_COMP") for o in OUTCOMES])
    price_columns = {c for b in bookmakers for c in (b.home, b.draw, b.away)}
    base = [c for c in df.columns if c not in price_columns]
    # The price text is dropped as soon as it is read, so that no stage has more columns than
    # spark.sql.codegen.maxFields, beyond which whole-stage code generation is switched off.
    read = df.select(*base, *[marked_price(F.col(c)).alias(c) for c in sorted(price_columns)])
    usable = []
    for b in bookmakers:
        keep = (F.col(b.home) >= 0) & (F.coalesce(b.draw, b.home) >= 0) & (F.coalesce(b.away, b.home) >= 0)
        usable += [F.when(keep, F.col(b.column(o))).alias(b.column(o)) for o in OUTCOMES]
    stats = []
    for o in OUTCOMES:
        prices = F.array(*[F.col(b.column(o)) for b in bookmakers])
        stats += [prices.alias(f"__p_{o}"), F.array_max(prices).alias(f"MAX_BET{o}")]
    summed = read.select(*base, *usable).select(*base, *stats)
    means, offered = [], []
    for o in OUTCOMES:
        means.append(mean_price(F.array_compact(f"__p_{o}")).alias(f"AVG_BET{o}"))
        columns = F.array(*[F.lit(b.column(o)) for b in bookmakers])
        place = F.array_position(F.col(f"__p_{o}"), F.col(f"MAX_BET{o}"))
        offered.append(F.when(F.col(f"MAX_BET{o}").isNotNull(), F.element_at(columns, place.cast("int"))).alias(f"MAX_BET{o}_COMP"))
    return summed.select(*base, *means, *[f"MAX_BET{o}" for o in OUTCOMES], *offered)


def match_quotes(matches: DataFrame, bookmakers: list[Bookmaker]) -> DataFrame:
    """One row per (match_id, kept bookmaker quote); copies of a match_id count once.

    Rows with one match_id are copies, so equal quotes are combined before and after one shuffle.
    """
    return (
        matches.select("match_id", F.inline(quote_array(bookmakers)))
        .select("match_id", "bookmaker", "priority", "h", "d", "a").distinct()
    )
