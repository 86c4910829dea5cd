"""Benchmark passages in documents, found with a suffix automaton of all benchmark items.

The automaton accepts every run of words of every item.  Reading a document word by word, it always
stands at the longest item passage that ends here, so one pass finds all windows of ten item words
(and whole items that are shorter) however many items there are.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelab.llm.tables import materialise
from fixturelab.llm.worker_memory import keep_only

WINDOW = 10
#: Item words per automaton (about 100 MB in a worker); larger benchmark sets take several passes.
BLOCK_WORDS = 200_000

_IN_WORD = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _IN_WORD else 0x20 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
_SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})
_FOUND = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64(), "spans": pa.list_(_SPAN), "items": pa.list_(pa.string())})


def words_of(text: str) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of anything beyond ASCII."""
    return text.encode().translate(_LOWER).split()


class SuffixAutomaton:
    """Generalised suffix automaton over words, with the items behind every window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.vocabulary = {w for _, words in items for w in words}
        self.shortest = min((len(w) for _, w in items if w), default=window)
        self.shortest = min(self.shortest, window)
        # Per state whose passages include a window: its length and the items that have a name.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    named = self.windows.setdefault(self._holding(state, size), {}).setdefault(size, set())
                    if item is not None:
                        named.add(item)

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state for ``source`` plus ``word`` alone; longer passages of its state stay behind."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        short = self._add(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = short
            source = self.link[source]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _holding(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of the passage at ``state``."""
        while self.length[self.link[state]] >= size and state:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans of hit words and the named items whose windows occur."""
        spans, items = [], set()
        known = bytes(map(self.vocabulary.__contains__, words))
        for run in re.finditer(rb"\x01{%d,}" % self.shortest, known):
            state = size = 0
            for i in range(*run.span()):
                word = words[i]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
                if word in self.next[state]:
                    state, size = self.next[state][word], size + 1
                at = state
                while at > 0:
                    for length, found in self.windows.get(at, {}).items():
                        if length <= size:
                            items |= found
                            spans.append([i + 1 - length, i + 1])
                    at = self.link[at]
        return merged(spans), items


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def _scan_column(text: Column, found: Column, automaton) -> Column:
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        keep_only()
        rows = []
        for text, before in zip(texts, earlier):
            text, before = text.as_py() or "", before.as_py()
            words = words_of(text)
            spans, items = automaton.value.scan(words)
            if before:
                spans = merged(spans + [[s["start"], s["end"]] for s in before["spans"]])
                items |= set(before["items"])
            rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in spans), "items": sorted(items),
                         "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(rows, _FOUND)

    return scan(text, found)


def find_passages(df: DataFrame, benchmark: DataFrame, found_col: str = "found", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``df`` with a struct column: number of words, hit words, their spans, and the items found.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item; an item of
    fewer words counts as one window and an item without words not at all.  Null texts have no
    words.  Spans count words from 0.  The words of an item with a null id are hit like any other, but
    the list of items, which is in text order, leaves it out, and so does any count of that list.
    The automaton is sent to every worker, so items are taken in blocks of about ``block_words``
    words; each further block is one more pass over the table.
    """
    spark = df.sparkSession
    size = F.coalesce(F.size(F.split(F.col(item_text_col), r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0))
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    block = F.pmod(F.xxhash64(item_col, item_text_col), F.lit(blocks))
    df = df.withColumn(found_col, F.lit(None).cast(FOUND))
    for i in range(blocks):
        rows = benchmark.where(block == i).select(F.col(item_col).cast("string"), item_text_col).collect()
        items = [(item, words_of(text)) for item, text in rows if text]
        automaton = spark.sparkContext.broadcast(SuffixAutomaton(items, window))
        df = df.withColumn(found_col, _scan_column(F.col(text_col), F.col(found_col), automaton))
        if i + 1 < blocks:
            df = materialise(df, "passages")
    return df


def cut_passages(text: Column, found: Column) -> Column:
    """The text without the hit spans, from the first to the last character of their words."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, hit in zip(texts.to_pylist(), spans.to_pylist()):
            if text and hit:
                places = [m.span() for m in _WORD.finditer(text)]
                for span in reversed(hit):
                    text = text[:places[span["start"]][0]] + text[places[span["end"] - 1][1]:]
            out.append(text)
        return pa.array(out, pa.string())

    return cut(text, found["spans"])
