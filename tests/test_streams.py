"""Streaming jobs end in the same table as the batch computation, whatever the batches."""

import os
import tempfile

from pyspark.sql import functions as F

from fixturelab.operators import cleaning, fixtures, form
from fixturelab.plans import streams
from fixturelab.streaming import fixture_upsert, team_form
from fixturelab.streaming.versioned import VersionedTable
from oracle import assert_same_rows, data_dir


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate files so a file stream reads it in several batches."""
    tagged = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def test_fixture_stream_equals_batch_and_survives_restart(spark):
    listings = spark.read.parquet(os.path.join(data_dir("sf0.01"), "fixture_rows.parquet"))
    work = tempfile.mkdtemp(prefix="fx-")
    src = f"{work}/src"
    _split_into_files(spark, listings, src, 5)
    stream = spark.readStream.schema(listings.schema).option("maxFilesPerTrigger", 2).parquet(src)
    q = fixture_upsert.upsert_stream(spark, stream, f"{work}/table", f"{work}/cp")
    q.awaitTermination()
    # A restart from the same checkpoint with no new files changes nothing.
    stream = spark.readStream.schema(listings.schema).option("maxFilesPerTrigger", 2).parquet(src)
    fixture_upsert.upsert_stream(spark, stream, f"{work}/table", f"{work}/cp").awaitTermination()
    got = fixture_upsert.current_table(spark, f"{work}/table", listings.schema).collect()
    assert_same_rows(got, fixtures.current_fixtures(listings).collect())
    assert len(VersionedTable(f"{work}/table").versions(spark)) >= 2


def test_team_form_stream_equals_batch(spark):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "match_rows.parquet"))
    work = tempfile.mkdtemp(prefix="tf-")
    src = f"{work}/src"
    _split_into_files(spark, rows, src, 4)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(src)
    apps = form.team_appearances(cleaning.typed_matches(stream, []))
    team_form.form_stream(spark, apps, f"{work}/table", f"{work}/cp").awaitTermination()
    from pyspark.sql.types import _parse_datatype_string

    from fixturelab.plans import oracle_sql
    from oracle import duck_rows

    got = VersionedTable(f"{work}/table").latest(spark, _parse_datatype_string(team_form.FORM_SCHEMA)).collect()
    assert_same_rows(got, duck_rows(oracle_sql.STREAM_TEAM_FORM_SQL, data_dir("sf0.001")))


def test_team_form_takes_files_together_and_counts_no_row_twice_after_a_restart(spark):
    # Made-up games: one file each, the last one landing later with an older date.
    work = tempfile.mkdtemp(prefix="tr-")
    schema = ("match_id long, div string, match_date string, home_team string, away_team string, home_goals string, "
              "away_goals string, full_time_result string, div_name string, season string")
    games = [(i, "E0", f"{i + 2:02d}/08/2024", "Ash", "Birch", "2", "1", "H", "One", "24_25") for i in range(4)]

    def land(game):
        spark.createDataFrame([game], schema).coalesce(1).write.mode("append").parquet(f"{work}/match_rows.parquet")

    for game in games:
        land(game)
    first = {r.team: r for r in streams.stream_team_form(spark, work, f"{work}/out").collect()}
    assert VersionedTable(f"{work}/out/table").versions(spark) == [0]
    assert (first["Ash"].games, first["Ash"].wins, first["Birch"].losses) == (4, 4, 4)
    land((9, "E0", "01/08/2024", "Birch", "Ash", "3", "0", "H", "One", "24_25"))
    again = {r.team: r for r in streams.stream_team_form(spark, work, f"{work}/out").collect()}
    assert (again["Ash"].games, again["Ash"].wins, again["Ash"].goals_for, again["Ash"].win_rate) == (5, 4, 8, 0.8)
    assert str(again["Ash"].last_date) == "2024-08-05"
