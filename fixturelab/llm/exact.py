"""Exact duplicates of new documents against an immutable snapshot, screened by binary fuse filters.

A snapshot never changes, so each of its shards gets a static filter of about nine bits per text.
A new batch first groups its own copies.  One digest per group then asks the shard's filter; nearly
all new texts end there.  The few positives are joined to the snapshot's groups and compared byte by
byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelab.llm.tables import materialise

KEYS_PER_SHARD = 500_000
BLANKS = " \t\n\x0b\x0c\r"


# --- the filter ---------------------------------------------------------------------------------


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys (the SplitMix64 finaliser) after adding a seed."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64(int(seed) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _places(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, one in each of three neighbouring segments."""
    first = ((mixed >> np.uint64(32)) * np.uint64(int(segments) * int(segment))) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (mixed & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _prints(mixed: np.ndarray) -> np.ndarray:
    return ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A three-way binary fuse filter of 64-bit keys: seed, segment size, segments, slots.

    Keys are peeled in rounds: slots used by one key only fix that key, which frees others.  Filled
    in reverse, the three slots of each key then XOR to its 8-bit fingerprint.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = max(2, len(keys))
    segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
    slots = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))) + 1
    segments = max(1, -(-slots // segment) - 2)
    for seed in range(1, 1000):
        mixed = _mix(keys, seed)
        places = _places(mixed, segment, segments)
        size = (segments + 2) * segment
        users = np.bincount(places.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # XOR of the keys that still use the slot
        for row in places:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        rounds, left = [], len(keys)
        alone = np.flatnonzero(users == 1)
        while len(alone):
            peeled, at = np.unique(owner[alone], return_index=True)
            rounds.append((peeled, alone[at]))
            left -= len(peeled)
            touched = places[:, peeled]
            np.subtract.at(users, touched.ravel(), 1)
            np.bitwise_xor.at(owner, touched.ravel(), np.tile(peeled, 3))
            touched = np.unique(touched)
            alone = touched[users[touched] == 1]
        if left == 0:
            break
    else:
        raise RuntimeError("no seed gives a filter")
    table, prints = np.zeros(size, np.uint8), _prints(mixed)
    for peeled, slot in reversed(rounds):
        table[slot] = 0
        table[slot] = prints[peeled] ^ np.bitwise_xor.reduce(table[places[:, peeled]], axis=0)
    return seed, segment, segments, table.tobytes()


def ask_filter(built: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always true for its own keys, rarely for others."""
    seed, segment, segments, slots = built
    mixed = _mix(keys.astype(np.uint64), seed)
    table = np.frombuffer(slots, np.uint8)
    return np.bitwise_xor.reduce(table[_places(mixed, segment, segments)], axis=0) == _prints(mixed)


# --- groups of equal texts ----------------------------------------------------------------------


def normalised(text: Column) -> Column:
    """The text without blanks, tabs and line breaks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def arrives_later(id_column: Column) -> Column:
    """Split a table that came at once into a snapshot and a batch of about equal size."""
    return F.pmod(F.xxhash64(id_column), F.lit(2)) == 1


def text_groups(keys: DataFrame) -> DataFrame:
    """One row per text: the row that stays (most code points, then smallest id) and the size."""
    best = F.max(F.struct("code_points", (-F.col("id")).alias("minus_id"), "id"))
    return keys.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("size"))


def snapshot_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of a snapshot's texts."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, segments, slots = build_filter(rows["digest"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "seed": seed, "segment": segment,
                             "segments": segments, "slots": [slots]})

    digests = groups.select(*_sharded(shards))
    return digests.groupBy("shard").applyInPandas(build, "shard long, seed int, segment int, segments int, slots binary")


def _sharded(shards: int) -> list[Column]:
    digest = F.xxhash64("text_sha256")
    return [digest.alias("digest"), F.pmod(F.xxhash64(digest), F.lit(shards)).alias("shard")]


def dealt_out(groups: DataFrame, shards: int, parts: int) -> DataFrame:
    """The digests of a new batch by shard, and within each shard in ``parts`` of about equal size."""
    part = F.pmod(F.xxhash64("text_sha256", F.lit(1)), F.lit(parts)).cast("int")
    return groups.select("text_sha256", *_sharded(shards), part.alias("part"))


def screen(groups: DataFrame, filters: DataFrame, shards: int, parts: int = 1) -> DataFrame:
    """The groups of a new batch that the snapshot may hold.

    A batch can be far larger than the snapshot, so every shard's small filter is repeated for
    ``parts`` tasks, which share the shard's digests.
    """

    def ask(filter_rows: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if filter_rows.empty or rows.empty:
            return rows[:0][["text_sha256"]]
        built = tuple(filter_rows[["seed", "segment", "segments", "slots"]].iloc[0])
        return rows.loc[ask_filter(built, rows["digest"].to_numpy()), ["text_sha256"]]

    asked = dealt_out(groups, shards, parts).groupBy("shard", "part")
    filters = filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    maybe = filters.groupBy("shard", "part").cogroup(asked).applyInPandas(ask, "text_sha256 string")
    return groups.join(maybe, "text_sha256", "left_semi")


def same_bytes(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose two documents have equal normalised bytes.

    ``pairs`` has ``text_sha256`` and the ids ``old_id`` and ``new_id``; ``texts`` has id and text.
    """
    asked = pairs.select("text_sha256", F.explode(F.array("old_id", "new_id")).alias("id"))
    # Hashing the few ids spares a sort of the texts, and costs the same share of any table size.
    # An id can stand for several texts; only the one that was asked for counts.
    found = (texts.join(asked.hint("shuffle_hash"), "id")
             .where(F.sha2(normalised(F.col("text")), 256) == F.col("text_sha256")).groupBy("text_sha256")
             .agg((F.min(normalised(F.col("text"))) != F.max(normalised(F.col("text")))).alias("differ"))
             .where("differ"))
    return pairs.join(found, "text_sha256", "left_anti")


def exact_duplicates(df: DataFrame, is_new: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts of a snapshot (rows where ``is_new`` is false) and of a new batch.

    Texts are equal if they are identical without blanks, tabs and line breaks; null counts as
    empty.  Returns a row per row of ``df``: ``id_col``, ``keep_id`` (most code points, then smallest
    id), ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat an id count as copies and
    share ``kept``; a null id comes last and is kept only in a group without any other.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), is_new.alias("is_new"))
    keys = materialise(texts.select(
        "id", F.coalesce("is_new", F.lit(True)).alias("is_new"), F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("code_points")), "text-keys")
    old = materialise(text_groups(keys.where("not is_new")), "snapshot")
    new = text_groups(keys.where("is_new"))
    shards = -(-old.count() // KEYS_PER_SHARD) or 1
    parts = -(-keys.where("is_new").count() // (shards * KEYS_PER_SHARD)) or 1
    maybe = screen(new, snapshot_filters(old, shards), shards, parts)
    pairs = old.alias("o").join(maybe.alias("n"), "text_sha256").select(
        "text_sha256", F.col("o.best.id").alias("old_id"), F.col("n.best.id").alias("new_id"),
        F.greatest("o.best", "n.best").alias("both_best"), (F.col("o.size") + F.col("n.size")).alias("both_size"))
    matched = same_bytes(materialise(pairs, "matches"), texts).drop("old_id", "new_id")
    groups = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    groups = groups.join(matched, "text_sha256", "left").select(
        "text_sha256", "is_new", F.coalesce("both_best", "best")["id"].alias("keep_id"),
        F.coalesce("both_size", "size").alias("group_size"))
    return keys.join(groups, ["text_sha256", "is_new"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
