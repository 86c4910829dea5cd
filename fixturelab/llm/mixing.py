"""A training mix of given source weights: sources are packed into blocks, and output shards draw blocks.

The words of a source, one document after another, are cut into blocks of equal length.  Every
output shard draws how many blocks it takes from each source; the draws are multinomial, given that
all shards together take what the weights ask for.  A source's draws number its slots, and each pass
over a source maps its slots to its blocks by another pseudorandom permutation.  Joining the blocks
by their index gives the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelab.llm.tables import ROW, materialise, with_row_key

BLANKS = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
# Shards that one task draws, and rows of a source that are packed together.
SHARDS_PER_TASK = 16
PACKED_ROWS = 10_000
# A recipe of this many sources takes about 10 MB on the driver and in each drawing task.
MOST_SOURCES = 100_000
ROUNDS = 4

SLOTS = "shard long, place int, source_no int, block long, keep int"


@dataclass(frozen=True)
class Share:
    """What a mix takes from one source: ``size`` and ``target`` in words, ``number`` by source name."""

    source: str | None
    number: int
    size: int
    target: float


def shares(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> list[Share]:
    """Targets that share all words by weight; ``weights`` repeat over the sources by name, null last.

    No target exceeds ``repeats`` times its source; what is left over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    open_sources, left = set(names), sum(sizes.values())
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * each > repeats * sizes[s]}
        if not full:
            target |= {s: float(weight[s] * each) for s in open_sources}
        target |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    return [Share(s, i, sizes[s], target[s]) for i, s in enumerate(names)]


def word_count(text: Column) -> Column:
    """Words of a text: runs without blanks, tabs or line breaks; null has none."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.octet_length(inner) > 0, F.size(F.split(inner, BLANKS))).otherwise(0).cast("long")


def mixed(value: np.ndarray, key: int) -> np.ndarray:
    """Well-scattered 64-bit numbers, the same for equal values and keys."""
    with np.errstate(over="ignore"):
        value = (value + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def permuted(slots: np.ndarray, n: int, keys: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0..n-1`` puts each slot; every key has one of its own.

    A Feistel network permutes the next power of four; numbers beyond ``n`` go through it again.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = slots.astype(np.uint64), np.arange(len(slots))
    keys = keys.astype(np.uint64)
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right ^ (keys[todo] << np.uint64(20)), turn + 1) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def slots_of(number: int, size: int, target: int, first: int, count: int, block_words: int, seed: int) -> tuple:
    """Block and words to keep of the slots ``first`` to ``first + count - 1`` of a source.

    A source's last block may be short and ends each pass, and the last slot of all is cut, so that
    all slots together hold exactly ``target`` words.
    """
    blocks, slot = -(-size // block_words), np.arange(first, first + count)
    turn, place = slot // blocks, slot % blocks
    keys = turn * 1_000_003 + number + seed * 7_919
    block = np.where(place < blocks - 1, permuted(np.minimum(place, max(blocks - 2, 0)), max(blocks - 1, 1), keys), blocks - 1)
    left = target - (turn * size + place * block_words)
    return block, np.minimum(left, block_words)


def slots_needed(size: int, target: int, block_words: int) -> int:
    """Slots that hold ``target`` words of a source."""
    full, rest = divmod(target, size) if size else (0, 0)
    return full * -(-size // block_words) + -(-rest // block_words)


def draw_slots(df: DataFrame, plan: list[Share], block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per slot of the mix: its shard and place there, and the block of a source that fills it."""
    spark = df.sparkSession
    size = np.array([s.size for s in plan], np.int64)
    target = np.array([round(s.target) for s in plan], np.int64)
    needed = np.array([slots_needed(int(a), int(b), block_words) for a, b in zip(size, target)], np.int64)
    shards = max(1, -(-int(needed.sum()) // shard_blocks))
    tasks = -(-shards // SHARDS_PER_TASK)
    own = -(-shards // tasks)

    def draw(batches):
        for batch in batches:
            for task in batch["id"]:
                # Every task has its even part of each source; its shards draw from that without putting back.
                start = needed // tasks * task + needed % tasks * task // tasks
                left = needed // tasks * (task + 1) + needed % tasks * (task + 1) // tasks - start
                rng = np.random.default_rng([seed, int(task)])
                for i in range(own):
                    drawn = rng.multivariate_hypergeometric(left, int(left.sum()) // (own - i), method="marginals")
                    for source in np.flatnonzero(drawn):
                        block, keep = slots_of(int(source), int(size[source]), int(target[source]), int(start[source]),
                                               int(drawn[source]), block_words, seed)
                        yield pd.DataFrame({"shard": own * task + i, "source_no": source, "block": block, "keep": keep})
                    start, left = start + drawn, left - drawn

    def placed(batches):
        for rows in draw(batches):
            key = int(rows["shard"].iloc[0]) * 1_000_003 + int(rows["source_no"].iloc[0])
            yield rows.assign(place=(mixed(np.arange(len(rows)).astype(np.uint64), key) >> np.uint64(33)).astype(np.int32))[
                ["shard", "place", "source_no", "block", "keep"]]

    return spark.range(0, tasks, 1, tasks).mapInPandas(placed, SLOTS)


def packed(sized: DataFrame, block_words: int, rows: int) -> DataFrame:
    """Every document cut at the ends of its source's blocks: block, words before the piece in the
    block, its first word in the document and its number of words.

    The order of a source's documents is by hash, so a source of any size is packed by many tasks.
    """
    parts = rows // PACKED_ROWS + 1
    sized = sized.where("size > 0").withColumn("part", F.pmod(F.xxhash64(ROW), F.lit(parts)))
    within = Window.partitionBy("source_no", "part").orderBy(ROW)
    before = sized.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("part")
    before = before.select("source_no", "part", (F.sum("words").over(earlier) - F.col("words")).alias("before"))
    start = F.col("before") + F.sum("size").over(within) - F.col("size")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    pieces = sized.join(before, ["source_no", "part"]).withColumn("start", start).select(
        "*", end.alias("end"), F.explode(blocks).alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    return pieces.select(
        ROW, "source_no", "block", (first - F.col("block") * block_words).cast("int").alias("before"),
        (first - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).cast("int").alias("n_words"))


@dataclass(frozen=True)
class Mix:
    """``documents``: the rows with ``size``, ``source_size`` and ``target``; ``pieces``: what the mix takes."""

    documents: DataFrame
    pieces: DataFrame
    texts: DataFrame

    def with_words(self) -> DataFrame:
        """``pieces`` with the ``words`` they take, one space between two."""
        words = F.slice(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), BLANKS), (F.col("first_word") + 1).cast("int"), F.col("n_words"))
        return self.pieces.join(self.texts, ROW).withColumn("words", F.array_join(words, " ")).drop("text")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> Mix:
    """Mix ``docs`` to as many words as they have, with shares by source weight (see ``shares``).

    ``pieces`` has a row for each piece of a document in each slot that takes it: ``shard``,
    ``place`` (sort by it, then by ``source_no``, ``block`` and ``before``), the row key ``ROW`` of
    the document, ``first_word`` (from 0) and ``n_words``.  ``with_words`` adds the words themselves.
    Equal input and ``seed`` give the same mix.

    A null source is one of its own, after all others.  Null and blank texts have no words and are
    never taken.  Rows that repeat an id, or the whole row, are documents of their own.  Other
    columns are ignored.  An empty table gives an empty mix.
    """
    named = with_row_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                     F.col(source_col).alias("source")), "id")
    sized = materialise(named.select(ROW, "id", "source", word_count(F.col("text")).alias("size")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    recipe = found.limit(MOST_SOURCES + 1).collect()
    if len(recipe) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    plan = shares({r.source: r.size for r in recipe}, weights, repeats)
    table = docs.sparkSession.createDataFrame([(s.source, s.number, s.size, s.target) for s in plan],
                                              "source string, source_no int, source_size long, target double")
    # At most MOST_SOURCES rows.
    sized = sized.join(F.broadcast(table.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Spark takes the slots for as few as the tasks that draw them, and would broadcast them all.
    slots = draw_slots(docs, plan, block_words, shard_blocks, seed).hint("merge")
    pieces = packed(sized, block_words, sum(r.rows for r in recipe)).join(slots, ["source_no", "block"])
    taken = F.least("n_words", F.col("keep") - F.col("before"))
    return Mix(sized, pieces.where("before < keep").select(
        "shard", "place", "source_no", "block", "before", ROW, "first_word", taken.alias("n_words")),
        named.select(ROW, "text"))
