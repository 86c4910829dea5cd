"""Every repeated 100-byte string of a corpus, found by hashed anchors.

A suffix array of all bytes would be many times the corpus, so places are sampled instead: of the byte
strings of length ``PIECE`` inside a 100-byte window, the one with the smallest hash is its anchor.
Equal windows have equal anchors at equal places, so two documents can share a window only where
their arrays hold the same anchor.  One anchor serves a run of neighbouring windows, its stretch.

An array is a stored table of stretches in the order of their anchors, first copies only.  A new
batch is merge-scanned against the arrays that exist.  A stretch that is there already is repeated as
a whole; stretches that share an anchor but differ elsewhere are compared window by window.  Arrays
of like size are merged before the next batch, so their number grows with the logarithm of the
number of batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fixturelab.llm.chunks import smallest
from fixturelab.llm.tables import ROW, materialise, with_row_key

MATCH = 100
PIECE = 24
#: Share of the ids that the first of two batches takes when a table comes at once.
FIRST_SHARE = 0.25
#: A window that holds an anchor also holds this many bytes before it, or as many after it.
BESIDE = (MATCH - PIECE) // 2

_RANDOM = np.random.default_rng(0x5AF1)
_BYTE = _RANDOM.integers(0, 2**64, (2, 256), dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            out = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            out[0] = 1
            _POWERS[i] = np.multiply.accumulate(out)
    return _POWERS


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """64-bit hashes of any substrings of ``data``, from running sums of a polynomial."""

    def __init__(self, data: bytes, which: int = 0):
        n = len(data)
        powers, self.inverse = _powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[which][np.frombuffer(data, np.uint8)] * powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """Per stretch: anchor hash, content hash, first window, number of windows, and its two sides.

    The sides are 15-bit hashes of the anchor with ``BESIDE`` bytes before it and after it, in one
    number; a side that the text is too short for is 0.
    """
    count = len(data) - MATCH + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 5
    hashes = Hashes(data)
    pieces = hashes.all(PIECE)
    low = np.uint64(0xFFFFFFFF)
    anchors = smallest((pieces & ~low) | np.arange(len(pieces), dtype=np.uint64), MATCH - PIECE + 1) & low
    starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    windows = np.diff(np.concatenate((starts, [count])))
    anchor = anchors[starts].astype(np.int64)
    shape = ((anchor - starts) * MATCH + windows).astype(np.uint64)
    content = _mix(hashes.of(starts, windows + (MATCH - 1)) + shape * np.uint64(_BASE))
    around = np.concatenate((hashes.all(PIECE + BESIDE), np.zeros(BESIDE, np.uint64))) >> np.uint64(49)
    before = np.where(anchor >= BESIDE, around[np.maximum(anchor - BESIDE, 0)], 0).astype(np.int64)
    sides = before << 15 | around[anchor].astype(np.int64)
    return pieces[anchor].view(np.int64), content.view(np.int64), starts, windows, sides


def _in_id_order(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    ids = batch.column(0).to_pylist()
    for row in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0)):
        yield row, (batch.column(1)[row].as_py() or "").encode()


def suffix_array(docs: DataFrame) -> DataFrame:
    """The stretches of ``docs(id, text)``.

    Copies within a batch of rows are known to be ``repeat``; they get an anchor of their own, so
    that a stretch in every document costs one row per batch where it meets the others.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(row, *stretches(data)) for row, data in _in_id_order(batch)]
            anchor, content, start, windows, sides = (np.concatenate([p[i] for p in parts]) for i in range(1, 6))
            if not len(anchor):
                continue
            owner = pa.array(np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]))
            repeat = np.ones(len(anchor), bool)
            repeat[np.unique(content, return_index=True)[1]] = False
            own = _mix(content.view(np.uint64) + np.arange(len(content), dtype=np.uint64) * np.uint64(_BASE)).view(np.int64)
            anchor, content = np.where(repeat, own, anchor), np.where(repeat, own, content)
            columns = [pa.array(anchor), pa.array(content), batch.column(0).take(owner), pa.array(start.astype(np.int32)),
                       pa.array(windows.astype(np.int16)), pa.array(sides.astype(np.int32)), pa.array(repeat)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "id", "start", "windows", "sides", "repeat"])

    return docs.select("id", "text").mapInArrow(
        sample, "anchor long, content long, id long, start int, windows short, sides int, repeat boolean")


def compact(levels: list[DataFrame]) -> list[DataFrame]:
    """Merge arrays of like size, newest first, until each is at least twice as large as the next."""
    levels = [(level, level.count()) for level in levels]
    while len(levels) > 1 and levels[-2][1] < 2 * levels[-1][1]:
        (a, m), (b, n) = levels[-2:]
        merged = a.union(b).repartition("anchor").sortWithinPartitions("anchor", "content")
        levels[-2:] = [(materialise(merged, "suffixes"), m + n)]
    return [level for level, _ in levels]


def add_batch(levels: list[DataFrame], docs: DataFrame, keep: bool = True) -> tuple[list[DataFrame], DataFrame]:
    """Scan ``docs(id, text)`` against the arrays; return the arrays with theirs and what was found.

    Found are stretches ``(id, start, windows, repeat)``: repeated as a whole, or to be compared
    window by window.  Ids must be larger than those of earlier batches.  ``keep=False`` leaves the
    new array out, when no further batch will come.
    """
    levels = compact(levels)
    merged = suffix_array(docs).withColumn("new", F.lit(True))
    for level in levels:
        merged = merged.union(level.withColumn("repeat", F.lit(False)).withColumn("new", F.lit(False)))

    def differ(side: Column) -> Column:
        """Whether stretches with this anchor and side differ elsewhere."""
        alike = W.partitionBy("anchor", side)
        return F.min("content").over(alike) != F.max("content").over(alike)

    order = W.partitionBy("anchor", "content").orderBy(F.col("id").asc_nulls_last(), "start")
    # Dealt out by anchor, the rows are in place for all three windows and are shuffled once.
    merged = (merged.repartition("anchor").withColumn("shared", differ(F.shiftright("sides", 15)) | differ(F.col("sides").bitwiseAND(F.lit(0x7FFF))))
              .withColumn("repeat", F.col("repeat") | (F.row_number().over(order) > 1)))
    if keep:
        merged = materialise(merged, "scanned")
        levels = [*levels, merged.where("new and not repeat").select("anchor", "content", "id", "start", "windows", "sides")]
    found = merged.where("(new and repeat) or (shared and not repeat)").select("id", "start", "windows", "repeat")
    return levels, materialise(found, "found")


def repeated_windows(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``(id, start)`` of the windows in the ``asked`` stretches that also occur earlier in them."""
    asked = asked.groupBy("id").agg(F.collect_set(F.struct("start", "windows")).alias("asked")).withColumnRenamed("id", "_id")
    texts = docs.join(asked.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id"))).select("id", "text", "asked")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in _in_id_order(batch):
                runs = [np.arange(s["start"], s["start"] + s["windows"]) for s in batch.column(2)[row].as_py()]
                starts = np.unique(np.concatenate(runs))
                starts = starts[starts + MATCH <= len(data)]
                columns = [pa.array(Hashes(data, i).of(starts, MATCH).view(np.int64)) for i in (0, 1)]
                owner = batch.column(0).take(pa.array(np.full(len(starts), row)))
                yield pa.RecordBatch.from_arrays([*columns, owner, pa.array(starts.astype(np.int32))],
                                                 ["high", "low", "id", "start"])

    order = W.partitionBy("high", "low").orderBy(F.col("id").asc_nulls_last(), "start")
    hashed = texts.mapInArrow(windows, "high long, low long, id long, start int")
    return hashed.withColumn("place", F.row_number().over(order)).where("place > 1").select("id", "start")


def repeated_bytes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``spans`` removed.

    A byte is removed if a 100-byte string that covers it also starts earlier: in a document with a
    smaller id, or further up in the same one.  Null counts as empty, and a null id comes last.
    Every row is a document of its own, also if it shares its id or has none.
    """
    docs = with_row_key(df.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")), "own_id")
    docs = docs.withColumnRenamed(ROW, "id")
    border = docs.agg(F.percentile_approx("id", FIRST_SHARE)).first()[0] or 0
    early = F.coalesce(F.col("id") <= border, F.lit(False))
    levels, first = add_batch([], docs.where(early))
    _, second = add_batch(levels, docs.where(~early), keep=False)
    found = first.union(second)
    whole = found.where("repeat").select("id", "start", (F.col("start") + F.col("windows") + MATCH - 1).alias("end"))
    single = repeated_windows(docs, found.where("not repeat")).select("id", "start", (F.col("start") + MATCH).alias("end"))
    spans = (whole.union(single).groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"))
             .withColumnRenamed("id", "_id"))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,end:int>>")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        rows = []
        for text, hit in zip(texts, hits):
            data, kept, spans, at = (text.as_py() or "").encode(), hashlib.sha256(), [], 0
            for span in hit.as_py() or []:
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(span["end"], spans[-1]["end"])
                else:
                    spans.append(span)
            for span in spans:
                kept.update(data[at:span["start"]])
                at = span["end"]
            kept.update(data[at:])
            rows.append({"n_bytes": len(data), "n_removed": sum(s["end"] - s["start"] for s in spans),
                         "n_spans": len(spans), "kept_sha256": kept.hexdigest(), "spans": spans})
        span = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return pa.array(rows, pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                                         "kept_sha256": pa.string(), "spans": pa.list_(span)}))

    joined = docs.join(spans.hint("shuffle_hash"), F.col("id") == F.col("_id"), "left")
    return joined.select(F.col("own_id").alias(id_col), cut("text", "hits").alias("r")).select(id_col, "r.*")
