"""Streaming jobs: current fixtures from listing snapshots, and current team form from results.

Both read a stored table as a file stream, process everything available, and return the sink
table as it stands afterwards.  Checkpoints and sink tables live under the session's shared
checkpoint folder unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from fixturelab.operators import cleaning, form
from fixturelab.session import shared_dir
from fixturelab.sources.tables import read_table, table_path
from fixturelab.streaming import fixture_upsert, team_form
from fixturelab.streaming.versioned import VersionedTable


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


# Files are taken together up to this size, so that a batch has work for all cores and the number of
# batches does not follow the number of files.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table as a file stream: its folder's part files, or a single stored file by name."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(data_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def stream_fixture_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge fixture snapshots, batch by batch, into the current-fixtures table."""
    base = out_dir or shared_dir(spark, "current-fixtures")
    listings = _stream(spark, data_dir, "fixture_rows")
    query = fixture_upsert.upsert_stream(spark, listings, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return fixture_upsert.current_table(spark, f"{base}/table", listings.schema)


def stream_team_form(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain every team's form over its newest 20 games as result rows stream in."""
    base = out_dir or shared_dir(spark, "team-form")
    rows = _stream(spark, data_dir, "match_rows")
    appearances = form.team_appearances(cleaning.typed_matches(rows, []))
    query = team_form.form_stream(spark, appearances, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return VersionedTable(f"{base}/table").latest(spark, _parse_datatype_string(team_form.FORM_SCHEMA))
