"""A keyed table kept as numbered Parquet versions, one per micro-batch.

``foreachBatch`` sinks write version ``v=<epoch>`` of the table.  Writing an epoch again (after a
restart replays it) overwrites that same version with the same rows, so a replay changes nothing;
readers take the highest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def versions(self, spark: SparkSession) -> list[int]:
        """Epochs with a complete version (the writer's success marker is present)."""
        fs, root, jvm = self._fs(spark)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, spark: SparkSession, schema) -> DataFrame:
        versions = self.versions(spark)
        if not versions:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/v={versions[-1]}")

    def latest_before(self, spark: SparkSession, schema, epoch: int) -> DataFrame:
        """The newest complete version older than ``epoch`` (the base a replayed epoch merges into)."""
        older = [v for v in self.versions(spark) if v < epoch]
        if not older:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/v={older[-1]}")

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")
