"""Odd inputs of single functions and operators, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from fixturelab.functions.dates import parse_day_first_date
from fixturelab.functions.numbers import whole_number
from fixturelab.operators.betting import top_ev_bets
from fixturelab.sources import landed


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


def test_line_end_after_a_date_is_another_form(spark):
    assert _one(spark, "1/8/2020", parse_day_first_date) == dt.date(2020, 8, 1)
    assert _one(spark, "1/8/2020\n", parse_day_first_date) is None


def test_long_fractions_are_not_whole_numbers(spark):
    assert [_one(spark, x, whole_number) for x in ("2", "2.0", "2.", ".0", "2.00000000001", "1.99999999999", "x", "")] == [
        2, 2, 2, 0, None, None, None, None]


def test_empty_file_is_reported(spark):
    files = spark.createDataFrame([(1, "A/B/20_21.csv", dt.datetime(2021, 1, 1), bytearray())],
                                  "file_id long, path string, landed_at timestamp, content binary")
    report, _ = landed.line_report(files)
    assert [(r.path, r.data_lines, r.kept_lines) for r in report.collect()] == [("A/B/20_21.csv", 0, 0)]


def test_top_bets_keep_ties(spark):
    bets = spark.createDataFrame([("m", e) for e in (0.5, 0.4, 0.4, 0.3, None)] + [("k", 0.1)], "model_version string, ev double")
    assert sorted(tuple(r) for r in top_ev_bets(bets, 2).collect()) == [("k", 0.1), ("m", 0.4), ("m", 0.4), ("m", 0.5)]
