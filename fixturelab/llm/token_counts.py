"""Token counts of texts of any length, summed over chunks.

A text is cut into chunks of fixed length that are counted apart.  A chunk's effect on a text is a
map from the state in which it is entered (the unfinished piece to its left) to a count and the
state in which it is left.  After the first safe cut in a chunk the entering state no longer
matters, so the map is stored as ``head`` (up to that cut), ``count`` (of all whole pieces) and
``tail`` (from the last cut).  Such maps compose associatively: neighbours are joined pair by pair,
as in a parallel prefix scan, until one is left.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.llm import bpe
from fixturelab.llm.worker_memory import keep_only

CHUNK = 1 << 20
Summary = tuple[str, int, str | None]


class Counter:
    """Counts tokens per piece with a vocabulary file's transducer."""

    def __init__(self, path: str):
        self.transducer, special = bpe.load_transducer(path)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = bpe.Words(lambda match: len(self.transducer.encode(match)), sum)

    def piece(self, piece: str) -> int:
        """Tokens of a run between safe cuts; a special string in it counts as one token."""
        if self.special and "<" in piece and self.special.search(piece):
            return len(self.special.findall(piece)) + sum(self.words[p] for p in self.special.split(piece) if p)
        return self.words[piece]

    def summary(self, chunk: str) -> Summary:
        parts = bpe.pieces(chunk)
        if len(parts) == 1:
            return chunk, 0, None
        inner = parts[1:-1]
        if self.special and self.special.search(chunk):
            return parts[0], sum(map(self.piece, inner)), parts[-1]
        return parts[0], sum(map(self.words.__getitem__, inner)), parts[-1]

    def compose(self, a: Summary, b: Summary) -> Summary:
        """The map of two neighbouring chunks.

        The piece that spans the border may itself hold a safe cut, at the border, which only its
        own split can tell.
        """
        joined = (a[0] if a[2] is None else a[2]) + b[0]
        middle = self.summary(joined)
        if a[2] is None and b[2] is None:
            return middle
        if a[2] is None:
            return (middle[0], middle[1] + (0 if middle[2] is None else self.piece(middle[2])) + b[1], b[2])
        if b[2] is None:
            return (a[0], a[1] + (0 if middle[2] is None else self.piece(middle[0])) + middle[1], middle[2] or middle[0])
        ends = self.piece(middle[0]) + (0 if middle[2] is None else self.piece(middle[2]))
        return a[0], a[1] + ends + middle[1] + b[1], b[2]

    def total(self, summaries: list[Summary]) -> int:
        while len(summaries) > 1:
            pairs = [self.compose(*summaries[i:i + 2]) for i in range(0, len(summaries) - 1, 2)]
            summaries = pairs + summaries[2 * len(pairs):]
        head, count, tail = summaries[0]
        return count + (self.piece(head) if head else 0) + (self.piece(tail) if tail else 0)


@lru_cache(maxsize=2)
def load_counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(df: DataFrame, path: str, text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``df`` without its text but with ``n_tokens``, as the vocabulary file's own library counts.

    Texts longer than ``chunk`` characters are counted by several tasks.  Null counts as empty and
    gives 0.  Rows stay apart even if they repeat; a column named ``n_tokens`` is replaced.
    """
    kind = "struct<head:string,count:bigint,tail:string>"

    @F.arrow_udf(kind)
    def summarise(chunks: pa.Array) -> pa.Array:
        keep_only(load_counter, bpe.load_transducer)
        counter = load_counter(path)
        rows = [counter.summary(c.as_py()) for c in chunks]
        return pa.array([dict(zip(("head", "count", "tail"), r)) for r in rows],
                        pa.struct({"head": pa.string(), "count": pa.int64(), "tail": pa.string()}))

    @F.arrow_udf("long")
    def total(rows: pa.Array) -> pa.Array:
        keep_only(load_counter, bpe.load_transducer)
        counter = load_counter(path)
        return pa.array([counter.total([(p["map"]["head"], p["map"]["count"], p["map"]["tail"]) for p in r])
                         for r in rows.to_pylist()], pa.int64())

    others = [c for c in df.columns if c not in (text_col, "n_tokens")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    last = F.floor(F.greatest(F.char_length(text) - 1, F.lit(0)) / chunk).cast("int")
    chunks = (df.select(F.struct(F.monotonically_increasing_id().alias("row"), *others).alias("key"), text.alias("text"))
              .select("key", "text", F.explode(F.sequence(F.lit(0), last)).alias("i"))
              .select("key", "i", F.substring("text", F.col("i") * chunk + 1, F.lit(chunk)).alias("chunk")))
    maps = chunks.select("key", "i", summarise("chunk").alias("map"))
    whole = maps.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("i", "map"))).alias("maps"))
    return whole.select("key", total("maps").alias("n_tokens")).select(*[F.col(f"key.{c}") for c in others], "n_tokens")
