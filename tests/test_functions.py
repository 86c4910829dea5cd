import datetime as dt

from pyspark.sql import functions as F

from fixturelab.functions.dates import parse_day_first_date
from fixturelab.functions.geo import great_circle_km
from fixturelab.functions.numbers import ratio_half_up, whole_number
from fixturelab.operators.form import div_half_up


def test_day_first_dates(spark):
    texts = ["1/8/2020", "14/08/99", "1/1/68", "1/1/69", "31/02/2020", "2014-09-13", " 1/8/2020", "1/8/020", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_date(F.col("t"))).collect()]
    assert got == [dt.date(2020, 8, 1), dt.date(1999, 8, 14), dt.date(2068, 1, 1), dt.date(1969, 1, 1),
                   None, None, None, None, None]


def test_whole_numbers(spark):
    texts = ["2", "2.0", "1.5", "x", "", None, "07", "3.", ".0", "1,5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [2, 2, None, None, None, None, 7, 3, 0, None]


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(1, 8), (5, 2), (1, 3), (2, 3), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [0.13, 2.5, 0.33, 0.67, 0.0]
    assert [r[0] for r in df.select(div_half_up(F.col("n"), F.col("d"))).collect()] == [0, 3, 0, 1, 0]


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (51.5, -0.1, 51.5, -0.1), (10.0, 20.0, None, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert round(got[0], 6) == 111.195084
    assert got[1] == 0.0
    assert got[2] is None
