"""Language identification with unigram piece models summed over all segmentations.

A language is a probability for every piece of one fixed vocabulary.  The probability of a word is
the sum over all ways to cut it into pieces, which the forward algorithm gives in one pass; no
single segmentation is chosen.  A text belongs to the language under which its words are likeliest.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from fixturelab.llm import bpe
from fixturelab.llm.worker_memory import keep_only

#: Labelled documents that each language is learnt from; whole texts of the first by hashed id.
DOCUMENTS_PER_LANGUAGE = 400
ROUNDS = 2
SMOOTHING = 0.01
UNKNOWN = "und"
#: Bytes after which forward sums are rescaled, before they get too small for a float.
RESCALED_EVERY = 24
MAX_WORDS = 150_000
PARTS_AT_ONCE = 100_000
TEXTS_AT_ONCE = 300
_LETTERS = regex.compile(r"\p{L}+")


@lru_cache(maxsize=2)
def load_pieces(path: str) -> dict[bytes, int]:
    return bpe.read_ranks(bpe.read_bytes(path))


def beginnings(pieces: Iterable[bytes]) -> set[bytes]:
    """What some piece starts with and goes on after; a search for pieces can end at anything else."""
    return {piece[:i] for piece in pieces for i in range(len(piece))}


@lru_cache(maxsize=2)
def load_beginnings(path: str) -> set[bytes]:
    return beginnings(load_pieces(path))


def runs_of_letters(text: str) -> list[bytes]:
    """Lower-cased words as bytes after a blank, whole however long they are."""
    return [b" " + word.encode() for word in _LETTERS.findall(text.lower())]


def expected_pieces(word: bytes, weights: dict[bytes, float], begun: set[bytes]) -> dict[bytes, float]:
    """How often each piece occurs in ``word``, averaged over all segmentations by probability.

    ``begun`` has the ``beginnings`` of the pieces.  Sums are kept as logarithms, so a word may be of any length.
    """
    n = len(word)
    ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
    for i in range(n):
        for j in range(i + 1, n + 1):
            if p := weights.get(word[i:j]):
                ending[j].append((i, p))
            if word[i:j] not in begun:
                break
    before = [0.0] + [-math.inf] * n
    for j in range(1, n + 1):
        if reached := [(before[i], p) for i, p in ending[j] if before[i] > -math.inf]:
            top = max(log for log, _ in reached)
            before[j] = top + math.log(sum(math.exp(log - top) * p for log, p in reached))
    # How probable it is that a segmentation has a border at each place.
    border = [0.0] * n + [1.0]
    out: dict[bytes, float] = {}
    for j in range(n, 0, -1):
        for i, p in ending[j] if border[j] else ():
            share = border[j] * p * math.exp(before[i] - before[j])
            border[i] += share
            out[word[i:j]] = out.get(word[i:j], 0.0) + share
    return out


class PieceTree:
    """The pieces as a tree, byte by byte, in two short arrays.

    The children of all nodes share one array: each node has its own shift, chosen so that no two
    children meet, and a slot names the node it belongs to.
    """

    def __init__(self, nodes: dict[bytes, int]):
        children: dict[int, list[tuple[int, int]]] = {}
        for node, i in nodes.items():
            if node:
                children.setdefault(nodes[node[:-1]], []).append((node[-1], i))
        room = 4 * len(nodes) + 512
        self.shift = np.zeros(len(nodes) + 1, np.int32)
        self.parent, self.child = np.zeros(room, np.int32), np.zeros(room, np.int32)
        # Three quarters stay free, so a few random shifts find room for any node; the largest go first.
        taken, places = bytearray(room), random.Random(0)
        for node, own in sorted(children.items(), key=lambda item: -len(item[1])):
            shift = places.randrange(room - 256)
            while any(taken[shift + byte] for byte, _ in own):
                shift = places.randrange(room - 256)
            self.shift[node] = shift
            for byte, i in own:
                taken[shift + byte], self.parent[shift + byte], self.child[shift + byte] = 1, node, i

    def follow(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The child of each node for a byte, 0 where it has none."""
        at = self.shift[node] + byte
        return np.where(self.parent[at] == node, self.child[at], 0)


class Model:
    """Piece probabilities per language, and the scores of words met so far."""

    def __init__(self, languages: list[str], pieces: dict[bytes, np.ndarray]):
        self.languages = languages
        # A tree of the pieces, byte by byte.  Node 0 is no node and node 1 the root; nodes that go on come first.
        begun = beginnings(pieces) | {b""}
        nodes = {node: i for i, node in enumerate([*sorted(begun), *sorted(pieces.keys() - begun)], 1)}
        self.going_on = len(begun)
        self.longest = max(map(len, pieces), default=0)
        self.tree = PieceTree(nodes)
        self.weights = np.zeros((len(nodes) + 1, len(languages)))
        for node, i in nodes.items():
            if node in pieces:
                self.weights[i] = pieces[node]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # One row per known part of a text: log probabilities, then the number of words.
        self.scores = np.zeros((0, len(self.languages) + 1), np.float32)

    def words(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word under every language: the forward sum over segmentations.

        Words of one length advance together, byte by byte.  Only the places that the longest piece can
        reach are held, and sums are rescaled on the way, so a word may be of any length.
        """
        out = np.zeros((len(words), len(self.languages)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == n)
            letters = np.frombuffer(b"".join([words[i] for i in at.tolist()]), np.uint8).reshape(-1, n)
            held = min(n, self.longest) + 1
            reached = np.zeros((held, len(at), len(self.languages)))
            reached[0] = 1
            for i in range(n):
                here = reached[i % held].copy()
                reached[i % held] = 0
                if i and i % RESCALED_EVERY == 0:
                    out[at] += np.log(here)
                    reached /= here
                    here[:] = 1
                row, node = np.arange(len(at)), np.ones(len(at), np.int32)
                for j in range(i, n):
                    node = self.tree.follow(node, letters[row, j])
                    row, node = row[node > 0], node[node > 0]
                    reached[(j + 1) % held, row] += here[row] * self.weights[node]
                    row, node = row[node <= self.going_on], node[node <= self.going_on]
                    if not len(row):
                        break
            out[at] += np.log(reached[n % held])
        return out

    def _learn(self, parts: list[str]) -> None:
        runs = [runs_of_letters(part) for part in parts]
        counts = np.fromiter(map(len, runs), np.int64, len(runs))
        distinct: dict[bytes, int] = {}
        rows = np.array([distinct.setdefault(word, len(distinct)) for run in runs for word in run], np.int64)
        scores = np.zeros((len(parts), len(self.languages) + 1))
        scores[:, -1] = counts
        if len(rows):
            np.add.at(scores[:, :-1], np.repeat(np.arange(len(parts)), counts), self.words(list(distinct))[rows])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.scores = np.concatenate((self.scores, scores.astype(np.float32)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the mean likelihood per word."""
        total = np.zeros(len(self.languages) + 1)
        parts = text.split() if text and self.languages else []
        for start in range(0, len(parts), PARTS_AT_ONCE):
            block = parts[start:start + PARTS_AT_ONCE]
            total += self.scores[np.fromiter(map(self.known.__getitem__, block), np.int64, len(block))].sum(0, np.float64)
        if not total[-1]:
            return UNKNOWN, 0.0
        mean = total[:-1] / total[-1]
        shares = np.exp(mean - mean.max())
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best] / shares.sum())

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if self.languages:
            new = set().union(*(text.split() for text in texts if text))
            if not new <= self.known.keys():
                missing = sorted(new - self.known.keys())
                if len(self.known) + len(missing) > MAX_WORDS:
                    self._forget()
                    missing = sorted(new)
                self._learn(missing)
        return [self.predict(text) for text in texts]


def fit(labelled: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        documents: int = DOCUMENTS_PER_LANGUAGE, rounds: int = ROUNDS) -> Model:
    """Learn every language from at most ``documents`` of its labelled rows, by expectation maximisation.

    The driver receives one number per language and piece of the vocabulary.  Rows without a label
    or text teach nothing.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and text is not null and id is not null")
    chosen = (rows.select("id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= documents).select("id"))
    words = (rows.join(F.broadcast(chosen), "id", "left_semi")
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
             .groupBy("lang", "word").count().persist())
    vocabulary = load_pieces(path)
    weights: dict[str, dict[bytes, float]] = {}
    for _ in range(rounds):
        known = labelled.sparkSession.sparkContext.broadcast(weights)

        def expect(batches):
            keep_only(load_pieces, load_beginnings)
            prior, begun = {piece: 1e-3 for piece in load_pieces(path)}, load_beginnings(path)
            for rows in batches:
                out: dict[tuple[str, bytes], float] = {}
                for lang, word, count in zip(rows["lang"], rows["word"], rows["count"]):
                    for run in runs_of_letters(word):
                        for piece, n in expected_pieces(run, known.value.get(lang, prior), begun).items():
                            out[lang, piece] = out.get((lang, piece), 0.0) + n * count
                yield pd.DataFrame([(lang, piece, n) for (lang, piece), n in out.items()], columns=["lang", "piece", "n"])

        found = (words.mapInPandas(expect, "lang string, piece binary, n double")
                 .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
        counts: dict[str, dict[bytes, float]] = {}
        for lang, piece, n in found:
            counts.setdefault(lang, {})[bytes(piece)] = n
        weights = {}
        for lang, own in counts.items():
            total = sum(own.values()) + SMOOTHING * len(vocabulary)
            weights[lang] = {piece: (own.get(piece, 0.0) + SMOOTHING) / total for piece in vocabulary}
    words.unpersist()
    languages = sorted(weights)
    return Model(languages, {piece: np.array([weights[lang][piece] for lang in languages])
                             for piece in (weights[languages[0]] if languages else ())})


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null."""

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([bool(_LETTERS.search((t.as_py() or "").lower())) for t in texts], pa.bool_())

    return search(text)


def language_column(text: Column, model: Model) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1); ``und`` and 0 for null or a text without a letter.

    A model that has learnt no language gives ``und`` and 0 for every text.
    """
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        keep_only()
        found = [f for i in range(0, len(texts), TEXTS_AT_ONCE)
                 for f in sent.value.predict_all(texts[i:i + TEXTS_AT_ONCE].to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)
