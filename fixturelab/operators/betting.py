"""Betting on logged model probabilities: picks, expected value, profit and backtests.

Probabilities come in columns ``p_home``, ``p_draw``, ``p_away``; prices are a match's best odds
``MAX_BETH/D/A``.  The pick is the most probable outcome (ties resolve away, then draw, then
home) - not the outcome of highest expected value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Display text of each result code.
RESULT_NAMES = {"H": "Home Win", "D": "Draw", "A": "Away Win"}

EV_DECIMALS = 9
PROFIT_DECIMAL = "decimal(38,12)"


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (match_id, model_version), the newest score row (greatest scored_at, then score_id),
    dropped when any of its probabilities is null.

    ``max_by`` is an aggregate with a map-side partial step, so a match scored many times is
    combined before the shuffle.
    """
    order = F.struct("scored_at", "score_id")
    latest = scores.groupBy("match_id", "model_version").agg(
        F.max_by(F.struct("score_id", "p_home", "p_draw", "p_away", "scored_at"), order).alias("s"))
    return latest.select("model_version", "match_id", "s.*").where(
        F.col("p_home").isNotNull() & F.col("p_draw").isNotNull() & F.col("p_away").isNotNull())


def pick_column(p_away: Column, p_draw: Column, p_home: Column) -> Column:
    """'A', 'D' or 'H': the most probable outcome, ties resolving A, then D, then H."""
    return (
        F.when((p_away >= p_draw) & (p_away >= p_home), F.lit("A"))
        .when(p_draw >= p_home, F.lit("D"))
        .otherwise(F.lit("H"))
    )


def _by_pick(pick: Column, home: Column, draw: Column, away: Column) -> Column:
    return F.when(pick == "H", home).when(pick == "D", draw).when(pick == "A", away)


def with_pick(df: DataFrame) -> DataFrame:
    """Add pick, its probability, its best price, EV (9 decimals) and the offering column."""
    pick = pick_column(F.col("p_away"), F.col("p_draw"), F.col("p_home"))
    df = df.withColumn("pick", pick)
    prob = _by_pick(F.col("pick"), F.col("p_home"), F.col("p_draw"), F.col("p_away"))
    price = _by_pick(F.col("pick"), F.col("MAX_BETH"), F.col("MAX_BETD"), F.col("MAX_BETA"))
    comp = _by_pick(F.col("pick"), F.col("MAX_BETH_COMP"), F.col("MAX_BETD_COMP"), F.col("MAX_BETA_COMP"))
    return (
        df.withColumn("probability", prob)
        .withColumn("price", price)
        .withColumn("ev", F.when(F.col("price").isNotNull(), F.round(F.col("probability") * F.col("price") - 1, EV_DECIMALS)))
        .withColumn("pick_column", F.when(F.col("price").isNotNull(), comp))
    )


def bookmaker_code(column_name: Column) -> Column:
    """Bookmaker code of an odds column: 'odds_bw_h' gives 'BW'."""
    return F.upper(F.regexp_extract(column_name, r"^odds_(.*)_[^_]*$", 1))


def scored_matches(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Latest usable scores joined to one row per match (copies of a match are identical)."""
    one_per_match = matches.dropDuplicates(["match_id"])
    return latest_scores(scores).join(one_per_match, "match_id")


def bet_profit(picked: DataFrame) -> DataFrame:
    """Rows with a known result and price; unit-stake profit: price - 1 if the pick won, else -1."""
    eligible = picked.where(F.col("full_time_result").isNotNull() & F.col("price").isNotNull())
    profit = F.when(F.col("pick") == F.col("full_time_result"), F.col("price") - 1).otherwise(F.lit(-1.0))
    return eligible.withColumn("profit", profit)


BET_COLUMNS = ("model_version", "match_id", "pick", "full_time_result", "price", "ev", "profit")


def value_bets(bets: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Bets whose (already rounded) EV is at least the threshold; the bound is inclusive."""
    return bets.where(F.col("ev") >= F.lit(threshold))


def top_ev_bets(bets: DataFrame, n: int = 10) -> DataFrame:
    """Per model version, every bet with EV at or above the version's n-th largest EV (ties stay).

    Spark cuts each partition to its best ranks before the shuffle, so a version may hold any share
    of the rows.
    """
    place = F.rank().over(Window.partitionBy("model_version").orderBy(F.col("ev").desc()))
    return bets.where(F.col("ev").isNotNull()).withColumn("__place", place).where(F.col("__place") <= n).drop("__place")


def strategy_bets(bets: DataFrame, mode: str = "all", threshold: float = 0.0, n: int = 10) -> DataFrame:
    if mode == "all":
        return bets
    if mode == "ev":
        return value_bets(bets, threshold)
    if mode == "top":
        return top_ev_bets(bets, n)
    raise ValueError(f"unknown betting mode {mode!r}")


def profit_summary(stake: float = 1.0) -> list[Column]:
    """Aggregates for a group of bets: count, mean unit profit and total profit at a stake.

    Profits are summed as exact decimals so the total does not depend on summation order.
    """
    exact = F.col("profit").cast(PROFIT_DECIMAL)
    return [
        F.count("profit").cast("bigint").alias("bets"),
        F.avg(exact).cast("double").alias("mean_profit"),
        F.coalesce((F.sum(exact) * F.lit(stake).cast("decimal(20,6)")).cast("double"), F.lit(0.0)).alias("total_profit"),
    ]


def strategy_row(name: str, bets: str, profit: str, stake: float) -> Column:
    """A strategy's bets, mean unit profit (null without bets) and total profit from columns that hold
    its number of bets and summed unit profit."""
    mean = F.col(profit).cast("double") / F.col(bets)
    return F.struct(F.lit(name).alias("strategy"), F.col(bets).alias("bets"), F.when(F.col(bets) > 0, mean).alias("mean_profit"),
                    (F.coalesce(F.col(profit).cast("double"), F.lit(0.0)) * stake).alias("total_profit"))


def backtest_summary(versions: DataFrame, bets: DataFrame, stake: float = 1.0) -> DataFrame:
    """One row per version in ``versions``: bets, mean profit (null without bets), total (0 without)."""
    agg = bets.groupBy("model_version").agg(*profit_summary(stake))
    return (
        versions.join(agg, "model_version", "left")
        .select("model_version", F.coalesce("bets", F.lit(0)).cast("bigint").alias("bets"), "mean_profit",
                F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"))
    )


def classification_report(picked: DataFrame) -> DataFrame:
    """Per version: precision, recall, F1 and support per class, macro and weighted means, accuracy.

    One grouped pass counts, per version, each class's hits, picks and results; all rows of the
    report are arithmetic on that single row.
    """
    actual, labels = F.col("full_time_result"), ("A", "D", "H")
    counts = picked.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if((F.col("pick") == x) & (actual == x)).alias(f"hits_{x}") for x in labels],
        *[F.count_if(F.col("pick") == x).alias(f"picks_{x}") for x in labels],
        *[F.count_if(actual == x).alias(f"support_{x}") for x in labels])

    def ratio(over: Column, under: Column) -> Column:
        return F.when(under > 0, over / under).otherwise(0.0)

    rates = counts.select("*", *[ratio(F.col(f"hits_{x}"), F.col(f"picks_{x}")).alias(f"precision_{x}") for x in labels],
                          *[ratio(F.col(f"hits_{x}"), F.col(f"support_{x}")).alias(f"recall_{x}") for x in labels])
    rates = rates.select("*", *[ratio(2 * F.col(f"precision_{x}") * F.col(f"recall_{x}"), F.col(f"precision_{x}") + F.col(f"recall_{x}"))
                                .alias(f"f1_{x}") for x in labels])
    support = sum((F.col(f"support_{x}") for x in labels), F.lit(0))
    hits = sum((F.col(f"hits_{x}") for x in labels), F.lit(0))

    def row(label: str, precision: Column, recall: Column, f1: Column, n: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                        f1.alias("f1"), n.cast("bigint").alias("support"))

    def means(label: str, weight) -> Column:
        total = sum((weight(x) for x in labels), F.lit(0))
        return row(label, *[sum((F.col(f"{m}_{x}") * weight(x) for x in labels), F.lit(0.0)) / total for m in ("precision", "recall", "f1")], support)

    rows = [row(x, *[F.col(f"{m}_{x}") for m in ("precision", "recall", "f1", "support")]) for x in labels]
    rows += [means("macro avg", lambda x: F.lit(1)), means("weighted avg", lambda x: F.col(f"support_{x}")),
             row("accuracy", F.lit(None), F.lit(None), hits / F.col("total"), F.col("total"))]
    return rates.select("model_version", F.inline(F.array(*rows)))
