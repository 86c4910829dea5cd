"""Each team's current form over its newest games, maintained as results stream in.

Only every team's newest ``n`` dated games are kept, so what is kept is bounded however long the
team's history; a late row counts only if it is among the newest ``n`` by (date, match_id).  Each
micro-batch is cut to its own newest games before it meets those kept so far, and both tables are
versioned by batch: a batch that is replayed after a restart starts from the version before it, so no
row counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelab.operators.form import div_half_up
from fixturelab.streaming.versioned import VersionedTable

FORM_SCHEMA = ("team string, games int, wins int, losses int, win_rate double, loss_rate double, "
               "goals_for bigint, goals_against bigint, last_date date")
GAME_COLUMNS = ("team", "date", "match_id", "goals_for", "goals_against", "won", "lost")
GAMES_KEPT = 20


def newest_games(games: DataFrame, n: int = GAMES_KEPT) -> DataFrame:
    """Every team's newest ``n`` games by (date, match_id); each task cuts its own rows before the shuffle."""
    newest = Window.partitionBy("team").orderBy(F.col("date").desc(), F.col("match_id").desc())
    return games.withColumn("__rn", F.row_number().over(newest)).where(F.col("__rn") <= n).drop("__rn")


def form_of(games: DataFrame) -> DataFrame:
    """One form row per team from its kept games; a goal sum is null when one of its counts is."""
    m, wins, losses = F.count(F.lit(1)), F.count_if("won"), F.count_if("lost")

    def rate(count: Column) -> Column:
        return div_half_up(count * 100, m) / 100.0

    def total(goals: str) -> Column:
        return F.when(F.count(goals) == m, F.sum(goals))

    return games.groupBy("team").agg(
        m.cast("int").alias("games"), wins.cast("int").alias("wins"), losses.cast("int").alias("losses"),
        rate(wins).alias("win_rate"), rate(losses).alias("loss_rate"),
        total("goals_for").alias("goals_for"), total("goals_against").alias("goals_against"),
        F.max("date").alias("last_date"))


def form_stream(spark: SparkSession, appearances: DataFrame, table_path: str, checkpoint: str,
                n: int = GAMES_KEPT, available_now: bool = True):
    """Start the stream; each batch writes a new version of the form table at ``table_path``, and of the
    games it rests on beside it."""
    table, kept = VersionedTable(table_path), VersionedTable(f"{table_path.rstrip('/')}-games")
    dated = appearances.where(F.col("date").isNotNull()).select(*GAME_COLUMNS)
    schema = dated.schema

    def update(batch: DataFrame, epoch: int) -> None:
        before = kept.latest_before(batch.sparkSession, schema, epoch)
        kept.write(newest_games(before.unionByName(batch), n), epoch)
        table.write(form_of(kept.latest(batch.sparkSession, schema)), epoch)

    writer = dated.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
