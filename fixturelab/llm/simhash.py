"""Near-duplicate documents by SimHash fingerprints, with candidates from the pigeonring principle.

Cut the 64 bits of two fingerprints into five segments on a ring.  If they differ in at most four
bits, then from some segment on every run of l segments differs in at most 4*l/5 bits: none in the
first, one in the first two, two in three, three in four.  Equality on the first segment and one
flipped bit at most in the second make an equi-join key of 26 bits; the longer runs are checked on
the pairs that meet, before the full distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelab.llm.components import connected_components
from fixturelab.llm.tables import materialise

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles: a bit is set if over half of all shingle hashes have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes())


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit numbers; a text without words, or null, gives 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64), pa.int64())

    return prints(text)


def _segment(bits: Column, at: int) -> Column:
    start, width = SEGMENTS[at % 5]
    return F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1))


def _key(first: int, bits: Column, flip: int | None = None) -> Column:
    """Join key: which segment comes first, that segment, and the next with one bit flipped or none."""
    following = _segment(bits, first + 1)
    if flip is not None:
        following = following.bitwiseXOR(F.lit(1 << flip))
    return F.shiftleft(_segment(bits, first), 13).bitwiseOR(following) + F.lit(first << 26)


def _run_mask(first: int, length: int) -> int:
    mask = 0
    for at in range(first, first + length):
        start, width = SEGMENTS[at % 5]
        mask |= ((1 << width) - 1) << start
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fingerprint`` values within four bits.

    Fingerprints that agree outside one group of four neighbouring bits are all near each other, so
    each is linked to the smallest of them only.  That joins up dense groups at linear cost; pairs
    that hang on the same smallest fingerprint need no link of their own.
    """
    bits = F.col("fingerprint")
    nibble = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), bits.bitwiseAND(F.lit(~(15 << 4 * i) if i < 15 else (1 << 60) - 1))
                                          .alias("rest")) for i in range(16)]))
    spread = prints.select("fingerprint", nibble.alias("outside"))
    smallest = spread.groupBy("outside").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = materialise(spread.join(smallest, "outside").select(F.col("fingerprint").alias("a"), "b"), "stars")
    hubs = stars.groupBy("a").agg(F.min("b").alias("hub"))
    known = materialise(prints.join(hubs, prints["fingerprint"] == hubs["a"], "left")
                        .select("fingerprint", F.coalesce("hub", "fingerprint").alias("hub")), "hubs")

    left = known.select(F.col("fingerprint").alias("a"), F.col("hub").alias("hub_a"), F.explode(F.array(*[
        _key(first, bits, flip) for first in range(5)
        for flip in (None, *range(SEGMENTS[(first + 1) % 5][1]))])).alias("key"))
    right = known.select(F.col("fingerprint").alias("b"), F.col("hub").alias("hub_b"),
                         F.explode(F.array(*[_key(first, bits) for first in range(5)])).alias("key"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first = F.shiftright("key", 26).cast("int")

    def within(length: int) -> Column:
        masks = F.array(*[F.lit(_run_mask(i, length)).cast("long") for i in range(5)])
        return F.bit_count(differ.bitwiseAND(masks[first])) <= length * MAX_BITS // 5

    near = left.join(right, "key").where(
        (F.col("a") < F.col("b")) & (F.col("hub_a") != F.col("hub_b")) & within(3) & within(4)
        & (F.bit_count(differ) <= MAX_BITS))
    return stars.union(near.select("a", "b"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (signed long) and ``component_id`` for every row of ``df``.

    Fingerprints link at four or fewer differing bits; a component's id is the smallest id in it
    (null only if all its ids are).  Texts without words share fingerprint 0, which links like any
    other.  Repeated rows stay and share a component.
    """
    rows = materialise(df.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col)).alias("fingerprint")),
                       "fingerprints")
    prints = materialise(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    component = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(component, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
