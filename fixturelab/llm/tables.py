"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelab.session import shared_dir
from fixturelab.sources.sinks import write_table

ROW = "_row"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared folder and return it read back.

    This cuts the lineage in a way that survives lost executors, and later stages read the stored
    rows instead of computing them again.
    """
    return write_table(df, shared_dir(df.sparkSession, name))


def with_row_key(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with a column ``ROW``: a number of its own for every row, in the order of the ids, null last.

    Ids that are all there and all different are that number already.  Otherwise rows are numbered
    in sorted order and stored, so that every later read sees the same numbers.
    """
    if df.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        return df.withColumn(ROW, F.col(id_col))
    order = F.col(id_col).asc_nulls_last()
    # The text's hash spreads the rows of one id, or of none, over several tasks.
    spread = df.withColumn(ROW, F.xxhash64(text_col)).repartitionByRange(order, ROW).sortWithinPartitions(order, ROW)
    return materialise(spread.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_rows(docs: DataFrame, decided: DataFrame, kept: Column) -> DataFrame:
    """``docs`` without the rows that ``decided`` does not keep, and without the row key that both have.

    Only the keys to drop are joined, and their stored size lets Spark choose how.
    """
    drop = materialise(decided.where(~kept).select(ROW), "dropped")
    return docs.join(drop, ROW, "left_anti").drop(ROW)
