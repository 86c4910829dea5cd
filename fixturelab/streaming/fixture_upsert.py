"""Fixture-list snapshots applied as a stream to the current-fixtures table.

Each micro-batch is merged into the newest earlier version of the table: per fixture key the row
with the greatest (listed_at, fixture_id) wins, whichever batch it came in.  The merge is
associative and commutative, so any split into batches and any arrival order give the same
table, and re-applying a batch after a restart gives the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixturelab.operators.fixtures import FIXTURE_KEY, current_fixtures
from fixturelab.streaming.versioned import VersionedTable


def upsert_stream(spark: SparkSession, listings: DataFrame, table_path: str, checkpoint: str,
                  key: tuple[str, ...] = FIXTURE_KEY, available_now: bool = True):
    """Start the streaming merge of ``listings`` (a streaming DataFrame) into ``table_path``."""
    table = VersionedTable(table_path)
    schema = listings.schema

    def merge(batch: DataFrame, epoch: int) -> None:
        base = table.latest_before(batch.sparkSession, schema, epoch)
        table.write(current_fixtures(base.unionByName(batch.select(*schema.fieldNames())), key), epoch)

    writer = listings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, table_path: str, schema) -> DataFrame:
    return VersionedTable(table_path).latest(spark, schema)
