"""Repeated passages across documents, found with content-defined chunks.

A gear hash rolls over the bytes of a text.  A chunk ends where the hash is the smallest within
``REACH`` bytes on both sides, which depends on nearby bytes only: after an insertion the cuts fall
into step again, and equal passages give equal chunks wherever they stand.  Chunks end between
characters and are compared by 128-bit digest.  Runs of neighbouring chunks that all occur earlier are
cut from a document if they are long enough to be a passage and not just a phrase, or are all of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fixturelab.llm.tables import ROW, with_row_key

REACH = 24
LONGEST = 1024
#: Repeated runs of fewer bytes are ordinary phrases and stay.
SHORTEST_RUN = 120
#: A random number per byte value, from a fixed seed.
GEAR = np.random.default_rng(0x6EA7).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after every byte: doubled, plus the byte's number, so 32 bytes count.

    Sums over 1, 2, 4, ... 32 bytes are built from two halves, all positions at once.
    """
    out = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16):
        out[span:] += out[:-span] << np.uint32(span)
    return out


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def chunk_ends(data: bytes) -> np.ndarray:
    """End offsets of the chunks, all between characters; no chunk is longer than about ``LONGEST`` bytes."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    cuts = np.zeros(0, np.int64)
    if n > 2 * REACH:
        hashes = gear_hashes(data)
        around = smallest(hashes, REACH)
        at = hashes[REACH:n - REACH]
        cuts = np.flatnonzero((at < around[:n - 2 * REACH]) & (at <= around[REACH + 1:])) + REACH + 1
    edges = np.concatenate(([0], cuts, [n]))
    gaps = np.diff(edges)
    if gaps.max() > LONGEST:
        edges = np.concatenate([np.arange(a, b, LONGEST) for a, b in zip(edges, edges[1:])] + [[n]])
    # A character of UTF-8 has at most three bytes after its first.
    later = np.append(np.frombuffer(data, np.uint8) & 0xC0 == 0x80, False)
    for _ in range(3):
        edges = edges + later[edges]
    return np.unique(edges[1:]).astype(np.int64)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``(id, start, end)`` of every chunk that also occurs earlier: smaller id, or same id and start.

    A chunk that a batch of rows holds several times is sent on once; its other copies are known to
    be repeats.  So even a chunk in every document costs one row per batch.
    """
    names = ["high", "low", "id", "start", "end", "repeat"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            first: dict[bytes, int] = {}
            digests, owners, starts, ends, repeats = [], [], [], [], []
            for row in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0)):
                data = (batch.column(1)[row].as_py() or "").encode()
                stops = chunk_ends(data)
                begins = np.concatenate((np.zeros(1, np.int64), stops[:-1])) if len(stops) else stops
                own = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(begins.tolist(), stops.tolist())]
                for digest in own:
                    repeats.append(digest in first)
                    first[digest] = row
                digests += own
                owners.append(np.full(len(own), row))
                starts.append(begins)
                ends.append(stops)
            if digests:
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                rows = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(rows),
                     pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(ends).astype(np.int32)),
                     pa.array(repeats)], names)

    chunks = docs.select("id", "text").mapInArrow(cut, "high long, low long, id long, start int, end int, repeat boolean")
    # Known repeats are spread by their own place, as they need no partner.
    spread = F.when(F.col("repeat"), F.xxhash64("id", "start")).otherwise(F.lit(0))
    order = F.row_number().over(W.partitionBy("high", "low", spread).orderBy(F.col("id").asc_nulls_last(), "start"))
    return chunks.withColumn("place", order).where("repeat or place > 1").select("id", "start", "end")


def long_runs(spans: list[dict], size: int, shortest: int = SHORTEST_RUN) -> list[dict]:
    """Neighbouring spans joined, without runs below ``shortest`` bytes unless one is the whole text."""
    runs: list[dict] = []
    for span in spans:
        if runs and runs[-1]["end"] == span["start"]:
            runs[-1]["end"] = span["end"]
        else:
            runs.append(dict(span))
    return [r for r in runs if r["end"] - r["start"] >= min(shortest, size)]


def cut_runs(text: Column, spans: Column) -> Column:
    """A struct of the ``spans`` cut, the bytes ``n_removed`` and the ``text`` that is left."""

    @F.arrow_udf("spans array<struct<start:int,end:int>>, n_removed long, text string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, repeated in zip(texts, found):
            text, repeated, runs = text.as_py(), repeated.as_py(), []
            if text and repeated:
                data, at, kept = text.encode(), 0, []
                runs = long_runs(repeated, len(data))
                for run in runs:
                    kept.append(data[at:run["start"]])
                    at = run["end"]
                text = b"".join([*kept, data[at:]]).decode()
            out.append({"spans": runs, "n_removed": sum(r["end"] - r["start"] for r in runs), "text": text})
        span = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return pa.array(out, pa.struct({"spans": pa.list_(span), "n_removed": pa.int64(), "text": pa.string()}))

    return cut(text, spans)


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, ``n_bytes``, ``n_removed``, ``spans`` (bytes cut) and the ``text`` that is left.

    Null stays null and has no bytes.  Every row is a document of its own, also if it shares its id
    or has none; those without come last.
    """
    docs = with_row_key(df.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text")), "own_id")
    docs = docs.withColumnRenamed(ROW, "id")
    spans = (repeated_chunks(docs).groupBy("id")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).withColumnRenamed("id", "_id"))
    joined = docs.join(spans.hint("shuffle_hash"), F.col("id") == F.col("_id"), "left")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (joined.select(F.col("own_id").alias(id_col), size.alias("n_bytes"), cut_runs(F.col("text"), F.col("spans")).alias("r"))
            .select(id_col, "n_bytes", "r.n_removed", "r.spans", "r.text"))
