"""Hand-worked odds and betting cases.  Prices, probabilities and results are made up."""

import pytest
from pyspark.sql import functions as F

from fixturelab.operators import betting, cleaning, odds

ODDS_COLS = ["odds_b365_h", "odds_b365_d", "odds_b365_a", "odds_bw_h", "odds_bw_d", "odds_bw_a",
             "odds_wh_h", "odds_wh_d", "odds_wh_a"]
BOOKS = [odds.Bookmaker("B365", 1, "odds_b365_h", "odds_b365_d", "odds_b365_a"),
         odds.Bookmaker("BW", 2, "odds_bw_h", "odds_bw_d", "odds_bw_a"),
         odds.Bookmaker("WH", 3, "odds_wh_h", "odds_wh_d", "odds_wh_a")]


def _summary(spark, rows):
    df = spark.createDataFrame(rows, "match_id long, " + ", ".join(f"{c} string" for c in ODDS_COLS))
    return {r["match_id"]: r for r in odds.with_odds_summary(df, BOOKS).collect()}


def test_average_and_best_prices(spark):
    got = _summary(spark, [(1, "2.00", "3.40", "4.00", "2.10", "3.40", "3.80", None, "3.60", "4.50")])[1]
    assert (got["AVG_BETH"], got["AVG_BETD"], got["AVG_BETA"]) == (2.05, 3.4, 3.9)
    assert (got["MAX_BETH"], got["MAX_BETD"], got["MAX_BETA"]) == (2.1, 3.4, 4.0)
    assert (got["MAX_BETH_COMP"], got["MAX_BETD_COMP"], got["MAX_BETA_COMP"]) == ("odds_bw_h", "odds_b365_d", "odds_b365_a")


def test_text_prices_drop_the_quote_and_missing_prices_are_skipped(spark):
    got = _summary(spark, [
        (2, "2.0", "n/a", "4", "3", None, "5", "", "3", "3"),
        (3, None, None, None, "1,95", "3", "3", "-", "3", "3"),
        (4, "2.675", "3.005", "1.005", None, None, None, None, None, None),
    ])
    assert (got[2]["AVG_BETH"], got[2]["AVG_BETD"], got[2]["AVG_BETA"]) == (3.0, None, 5.0)
    assert got[2]["MAX_BETA_COMP"] == "odds_bw_a"
    assert got[3]["AVG_BETH"] is None and got[3]["MAX_BETH"] is None
    assert (got[4]["AVG_BETH"], got[4]["AVG_BETD"], got[4]["AVG_BETA"]) == (2.68, 3.01, 1.01)
    assert got[4]["MAX_BETH"] == 2.675


def test_averages_are_exact_for_many_decimals_and_large_prices(spark):
    got = _summary(spark, [(5, "99999999999999", "3.40", "2.0049999", "2.10", "3.50", None, None, None, None),
                           (6, "1.0000001", "2.00499999999", "1e9", "1.0099999", "2.005", "2", None, None, None),
                           (7, "1.0000001", "2.00499999999", "3", "1.0099999", "2.005", "2", None, None, None)])
    assert (got[5]["AVG_BETH"], got[5]["AVG_BETD"], got[5]["AVG_BETA"]) == (50000000000000.55, 3.45, 2.0)
    assert (got[5]["MAX_BETH"], got[5]["MAX_BETH_COMP"]) == (99999999999999.0, "odds_b365_h")
    assert (got[6]["AVG_BETH"], got[6]["AVG_BETD"]) == (1.01, 2.01)  # the triple with a text price is left out
    assert (got[7]["AVG_BETH"], got[7]["AVG_BETD"], got[7]["AVG_BETA"]) == (1.01, 2.0, 2.5)


def test_matches_are_typed_newest_first(spark):
    rows = [(1, "1/8/2020"), (2, "2/8/2020"), (3, "x"), (4, "2/8/20"), (5, None), (6, "31/12/99")]
    raw = spark.createDataFrame(rows, "match_id long, match_date string")
    for name in ODDS_COLS:
        raw = raw.withColumn(name, F.lit("2.5"))
    got = cleaning.clean_matches(raw, BOOKS).collect()
    assert [r["match_id"] for r in got] == [4, 2, 1, 6, 5, 3]
    assert got[0]["AVG_BETH"] == 2.5


EXAMPLE_BETS = [
    # (id, p_away, p_draw, p_home, H, D, A, result)
    (1, 0.2, 0.3, 0.5, 2.5, 3.2, 4.0, "H"),
    (2, 0.5, 0.25, 0.25, 3.0, 3.5, 2.5, "D"),
    (3, 0.375, 0.25, 0.375, 2.5, 3.5, 2.0, "A"),
    (4, 0.25, 0.5, 0.25, 4.0, 2.0, 4.0, "D"),
]


@pytest.fixture(scope="module")
def bets(spark):
    df = spark.createDataFrame(
        [("v1", *r[:7], "c_h", "c_d", "c_a", r[7]) for r in EXAMPLE_BETS],
        "model_version string, match_id long, p_away double, p_draw double, p_home double, MAX_BETH double, "
        "MAX_BETD double, MAX_BETA double, MAX_BETH_COMP string, MAX_BETD_COMP string, MAX_BETA_COMP string, "
        "full_time_result string")
    return betting.bet_profit(betting.with_pick(df)).select(*betting.BET_COLUMNS).persist()


def test_picks_ev_and_profit(bets):
    got = {r["match_id"]: (r["pick"], r["ev"], r["profit"]) for r in bets.collect()}
    assert got == {1: ("H", 0.25, 1.5), 2: ("A", 0.25, -1.0), 3: ("A", -0.25, 1.0), 4: ("D", 0.0, 1.0)}


def test_strategies(spark, bets):
    versions = bets.select("model_version").distinct()

    def summary(mode, **kw):
        chosen = betting.strategy_bets(bets, mode, kw.get("threshold", 0.0), kw.get("n", 10))
        r = betting.backtest_summary(versions, chosen, 10.0).collect()[0]
        return r["bets"], r["mean_profit"], r["total_profit"]

    assert summary("all") == (4, 0.625, 25.0)
    assert summary("ev", threshold=0.0) == (3, 0.5, 15.0)
    assert summary("top", n=1) == (2, 0.25, 5.0)
    assert summary("ev", threshold=1.0) == (0, None, 0.0)


def test_top_n_keeps_ties_and_falls_back_to_smallest(bets):
    assert bets.transform(lambda b: betting.top_ev_bets(b, 2)).count() == 2
    assert bets.transform(lambda b: betting.top_ev_bets(b, 10)).count() == 4


def test_outcome_labels_are_fixed(spark):
    df = spark.createDataFrame([(1, "A"), (2, "D"), (3, "H"), (4, None), (5, "X")], "match_id long, full_time_result string")
    got = [r["label"] for r in cleaning.encode_outcome(df).orderBy("match_id").collect()]
    assert got == [0, 1, 2, None, None]


def test_classification_report(spark):
    df = spark.createDataFrame([("v", "H", "H"), ("v", "H", "A"), ("v", "A", "A"), ("v", "D", "H")],
                               "model_version string, full_time_result string, pick string")
    got = {r["label"]: r for r in betting.classification_report(df).collect()}
    assert got["H"]["precision"] == 0.5 and got["H"]["recall"] == 0.5 and got["H"]["support"] == 2
    assert got["D"]["precision"] == 0.0 and got["D"]["f1"] == 0.0
    assert got["accuracy"]["f1"] == 0.5 and got["accuracy"]["precision"] is None
    assert got["macro avg"]["support"] == 4
