"""Writers: the partitioned match layout, headed CSV exports and small run tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_PARTITIONS = ("country", "div", "season")


def write_partitioned(df: DataFrame, path: str, partitions: tuple[str, ...] = MATCH_PARTITIONS) -> None:
    """Write ``df`` laid out by ``partitions``; only the partitions present in ``df`` are replaced.

    Rows are clustered by the partition columns.  Adaptive execution then splits what is large by its
    measured size, so a division that holds a big share of all rows is written by as many tasks as
    it needs, and small ones share a task.
    """
    (df.hint("rebalance", *[F.col(c) for c in partitions])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a partitioned layout back with the column types and order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def read_country(spark: SparkSession, path: str, like: DataFrame, country: str) -> DataFrame:
    """One country's combined table: partition pruning reads only that country's folders."""
    return read_partitioned(spark, path, like).where(F.col("country") == country)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV without an index column; leading and trailing spaces of values are kept."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a run table to Parquet and return it read back (cuts the lineage at a shared folder)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV export with an explicit schema (dates and numbers typed, no inference)."""
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))
