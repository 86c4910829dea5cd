"""Hand-worked cases for pages, landed files, the split and folds.  Pages and files are made up."""

import datetime as dt

from pyspark.sql import functions as F
from fixturelab.sources import landed

PAGE = """<html><body><!-- <a href="hidden/2425/X.csv">Hidden</a> -->
<script>var s = '<a href="js/2425/Y.csv">Script</a>';</script>
<a href="files/2425/E0.csv">
   Top <b>Flight</b> </a>
<a href='files/2324/E0.csv'>Top Flight</a><a href="files/notes.txt">Notes</a>
<a class="x" href="https://elsewhere.example/full/E1.csv">Other</a></body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, content binary")


def test_headers_bind_by_name_and_bad_lines(spark):
    t = dt.datetime(2024, 1, 1)
    files = _files(spark, [
        (1, "C/One/24_25.csv", t, b"Date,HomeTeam,AwayTeam\r\n1/8/2024,A,B\r\n"),
        (2, "C/Two/24_25.csv", t, b"AwayTeam,HomeTeam,Date\n" + b"B,A,2/8/2024\n" + b"D,C\n" + b"F,E,3/8/2024,extra\n,,\n"),
        (3, "C/Two/23_24.csv", t, b"\xef\xbb\xbfHomeTeam,AwayTeam\n\xc3\x85s,B\n"),
        (4, "C/Old/09_10.csv", t, b"HomeTeam,AwayTeam\nA\xe9,B\n"),
    ])
    rows = {(r["path"], r["line_no"]): r for r in landed.csv_tree_scan(files).collect()}
    assert (rows[("C/One/24_25.csv", 2)]["home_team"], rows[("C/One/24_25.csv", 2)]["match_date"]) == ("A", "1/8/2024")
    assert (rows[("C/Two/24_25.csv", 2)]["home_team"], rows[("C/Two/24_25.csv", 2)]["away_team"]) == ("A", "B")
    assert rows[("C/Two/24_25.csv", 3)]["match_date"] is None
    assert ("C/Two/24_25.csv", 4) not in rows and ("C/Two/24_25.csv", 5) not in rows
    assert rows[("C/Two/23_24.csv", 2)]["home_team"] == "Ås"
    assert rows[("C/Old/09_10.csv", 2)]["home_team"] == "Aé"
    assert rows[("C/Two/24_25.csv", 2)]["div_name"] == "Two" and rows[("C/Two/24_25.csv", 2)]["season"] == "24_25"
    report, rejected = landed.line_report(files)
    got = {r["path"]: (r["encoding"], r["data_lines"], r["kept_lines"], r["long_lines"], r["blank_lines"])
           for r in report.collect()}
    assert got["C/Two/24_25.csv"] == ("utf-8", 4, 2, 1, 1)
    assert got["C/Old/09_10.csv"] == ("latin-1", 1, 1, 0, 0)
    assert [(r["path"], r["line_no"]) for r in rejected.collect()] == [("C/Two/24_25.csv", 4)]


def test_one_file_is_read_by_header(spark):
    files = _files(spark, [
        (1, "C/full.csv", dt.datetime(2024, 1, 1), b"Home,Away\nOld,B\n"),
        (2, "C/full.csv", dt.datetime(2024, 2, 1), b"Away,Home,HG\r\nB,A,2\r\nD\r\n,,3\r\nB,A,2,over\r\n"),
    ])
    rows = landed.csv_scan(files, "C/full.csv", ["Home", "Away", "Res"]).collect()
    assert sorted(map(tuple, rows)) == [("C/full.csv", 2, "A", "B", None), ("C/full.csv", 3, None, "D", None)]


def test_latest_landing_wins(spark):
    files = _files(spark, [
        (1, "C/One/24_25.csv", dt.datetime(2024, 1, 1), b"<html>error</html>\n"),
        (2, "C/One/24_25.csv", dt.datetime(2024, 1, 8), b"HomeTeam,AwayTeam\nA,B\n"),
    ])
    assert [r["home_team"] for r in landed.csv_tree_scan(files).collect()] == ["A"]


def test_one_hot_unseen_division_is_all_zero(spark):
    from pyspark.ml.feature import OneHotEncoder, StringIndexer
    from pyspark.ml.functions import vector_to_array

    train = spark.createDataFrame([("a",), ("b",)], "div string")
    rows = spark.createDataFrame([("a",), ("b",), ("z",)], "div string")
    idx = StringIndexer(inputCol="div", outputCol="i", stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    enc = OneHotEncoder(inputCols=["i"], outputCols=["v"], dropLast=True).fit(idx.transform(rows))
    got = [r[0] for r in enc.transform(idx.transform(rows)).select(vector_to_array("v")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_csv_export_round_trip(spark, tmp_path):
    from fixturelab.operators import cleaning
    from fixturelab.sources import sinks

    # Made-up typed rows with nulls and a repeated row.
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), "A, B", None, 1.5), (1, dt.date(2024, 1, 2), "A, B", None, 1.5),
         (2, None, None, 3, None)], "match_id long, date date, team string, goals long, price double")
    sinks.write_csv(df, str(tmp_path / "out"))
    back = sinks.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    kept = cleaning.drop_empty_columns(spark.createDataFrame([(1, None), (2, None)], "a long, b string"))
    assert kept.columns == ["a"]
    rows = cleaning.drop_blank_rows(spark.createDataFrame([(1, None), (None, None)], "a long, b string"))
    assert rows.count() == 1


def test_partitioned_sink_reads_back_and_replaces_only_written_partitions(spark, tmp_path):
    from fixturelab.plans import sources as source_jobs
    from fixturelab.sources import sinks
    from oracle import assert_same_rows, data_dir

    folder = data_dir("sf0.001")
    path = str(tmp_path / "layout")
    back = source_jobs.partitioned_sink(spark, folder, out_path=path)
    rows = back.collect()
    assert len(rows) == spark.read.parquet(f"{folder}/match_rows.parquet").count()
    # Each country's folder is its combined table.
    country = sinks.read_country(spark, path, back, "Eastmarch").collect()
    assert_same_rows(country, [r for r in rows if r["country"] == "Eastmarch"])
    assert len({r["div"] for r in country}) > 1
    one = back.where((F.col("div") == "E0") & (F.col("season") == "24_25"))
    # Materialised first: the layout is rewritten while it is the source of these rows.
    changed = spark.createDataFrame(one.withColumn("home_team", F.lit("changed")).collect(), back.schema)
    sinks.write_partitioned(changed, path)
    again = sinks.read_partitioned(spark, path, back)
    assert again.count() == len(rows)
    assert again.where(F.col("home_team") == "changed").count() == changed.count() > 0
    others = [r for r in rows if not (r["div"] == "E0" and r["season"] == "24_25")]
    assert_same_rows(again.where(~((F.col("div") == "E0") & (F.col("season") == "24_25"))).collect(), others)
