"""Connected components of a link table, by repeated shuffles and without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Alternates two star steps: every node first hands its larger neighbours to its smallest one,
    then its smaller ones.  The links become one star per component after a number of rounds that
    grows with the logarithm of the component's size.  Each round is stored, so none is repeated.
    """
    stars = materialise(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while state != (state := _signature(stars)):
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centre, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialise(small.union(centre.select("a", "m")).distinct(), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
