"""Byte-level BPE as a finite-state transducer that is built while texts run through it.

Greedy merging looks like a global process, but the encoding of a prefix always ends in the one
token ``t`` for which (last token before ``t``, ``t``) is a pair that merging leaves alone.  So a
state needs only the bytes from which a vocabulary entry may still be running.  Its transition on a
byte lists the entries that end there, longest first, and the first one that holds beside its left
neighbour is the token.  States and pairs are worked out when a text first needs them and kept.
Tokens are certain, and are emitted, once every position that may still start an entry agrees on
them, which bounds the lookahead.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs
import regex

# Unicode white space, as the tokenizer libraries read \s.
SPACE = r"\t-\r \x85\xa0  -     　"
# The public split pattern of this vocabulary family.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MAX_WORDS = 150_000
MAX_PAIRS = 500_000
SETTLE_EVERY = 4096


class Transducer:
    """Deterministic transducer from bytes to token ids for one vocabulary and its merge ranks."""

    def __init__(self, vocabulary: dict[bytes, int], merges: dict[tuple[bytes, bytes], int] | None = None):
        """Without ``merges``, a pair merges when its bytes are a vocabulary entry, lowest id first."""
        if len(vocabulary.keys() & {bytes((b,)) for b in range(256)}) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        self.ids = vocabulary
        self.merges = merges
        self.tokens = {i: entry for entry, i in vocabulary.items()}
        self.running = {entry[:n] for entry in vocabulary for n in range(1, len(entry))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.start: dict = {None: b""}
        self.states = {b"": self.start}

    def _rank(self, a: bytes, b: bytes) -> int | None:
        return self.ids.get(a + b) if self.merges is None else self.merges.get((a, b))

    def merge(self, word: bytes) -> list[bytes]:
        """Plain merging, lowest rank first and leftmost among equals; used on pairs of tokens only."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:])]
            best = min((r for r in ranks if r is not None), default=None)
            if best is None:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _holds(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves two tokens side by side as they are."""
        a, b = self.tokens[pair[0]], self.tokens[pair[1]]
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        out = self.pairs[pair] = self.merge(a + b) == [a, b]
        return out

    def _advance(self, state: dict, byte: int) -> tuple[dict, tuple[tuple[int, int], ...]]:
        """Build a transition: the next state, and (id, length) of the entries that end here."""
        tail = state[None] + bytes((byte,))
        ends = tuple((self.ids[t], len(t)) for i in range(len(tail)) if (t := tail[i:]) in self.ids)
        while tail and tail not in self.running:
            tail = tail[1:]
        following = self.states.setdefault(tail, {None: tail})
        out = state[byte] = following, ends
        return out

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        state, pairs, out = self.start, self.pairs, []
        path = [(-1, 0)]  # per position: the token that ends there and its length
        for byte in word:
            state, ends = state.get(byte) or self._advance(state, byte)
            for end in ends:
                before = path[-end[1]][0]
                if before < 0:
                    break
                pair = before, end[0]
                holds = pairs.get(pair)
                if holds or holds is None and self._holds(pair):
                    break
            path.append(end)
            if len(path) > SETTLE_EVERY:
                path = self._settle(path, len(state[None]), out)
        return out + self._walk(path, len(path) - 1, 0)

    @staticmethod
    def _walk(path: list[tuple[int, int]], at: int, down_to: int) -> list[int]:
        ids = []
        while at > down_to:
            ids.append(path[at][0])
            at -= path[at][1]
        return ids[::-1]

    def _settle(self, path: list[tuple[int, int]], running: int, out: list[int]) -> list[tuple[int, int]]:
        """Emit the tokens on which all live positions agree; return the path that is left."""
        live = set(range(len(path) - 1 - running, len(path)))
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(last - path[last][1])
        shared = live.pop()
        out += self._walk(path, shared, 0)
        return [(path[shared][0], 0), *path[shared + 1:]]


def read_bytes(path: str) -> bytes:
    """A file of bounded size (a vocabulary), by plain path or by URI of a store."""
    if "://" in path:
        store, path = pa.fs.FileSystem.from_uri(path)
    else:
        store = pa.fs.LocalFileSystem()
    with store.open_input_stream(path) as f:
        return f.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and number on each line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in JSON vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_json(content: bytes) -> tuple[dict[bytes, int], dict[tuple[bytes, bytes], int], list[str]]:
    """Vocabulary, merge ranks and special strings of a byte-level BPE tokenizer file."""
    spec = json.loads(content)
    byte_of = byte_alphabet()

    def raw(token: str) -> bytes:
        return bytes(byte_of[c] for c in token)

    special = [t["content"] for t in spec.get("added_tokens", []) if t.get("special")]
    model = spec["model"]
    vocabulary = {raw(t): i for t, i in model["vocab"].items() if t not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return vocabulary, {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}, special


class Words(dict):
    """Result per piece of text between safe cuts, computed once and forgotten when too many are newer.

    A piece starts at a single blank between two other characters.  No match of the split pattern
    crosses such a place, so pieces can be split and encoded on their own.  Matches are pieces too,
    as a word meets many punctuation marks.  When ``MAX_WORDS`` results are held, they become the
    older half; those that are met again move back, the others go with the next change.
    """

    def __init__(self, of_match, combine):
        super().__init__()
        self.of_match = of_match
        self.combine = combine
        self.older: dict = {}
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, piece: str):
        out = self.older.get(piece)
        if out is None:
            matches = self.split(piece)
            out = self.of_match(piece.encode()) if len(matches) == 1 else self.combine([self._match(m) for m in matches])
        return self._keep(piece, out)

    def _match(self, match: str):
        out = self.get(match)
        return self._keep(match, self.of_match(match.encode())) if out is None else out

    def _keep(self, piece: str, out):
        if len(piece) < 100:
            if len(self) >= MAX_WORDS:
                self.older = dict(self)
                self.clear()
            self[piece] = out
        return out


_UNSAFE = regex.compile(rf"[{SPACE}]{{2}}|^[{SPACE}]|[{SPACE}]$").search
_SAFE_CUT = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])").split


def pieces(text: str) -> list[str]:
    """Cut ``text`` before every single blank that stands between two other characters."""
    parts = _SAFE_CUT(text) if _UNSAFE(text) else text.split(" ")
    return [parts[0], *[" " + p for p in parts[1:]]]


@lru_cache(maxsize=2)
def load_transducer(path: str) -> tuple[Transducer, list[str]]:
    """The transducer of a vocabulary file, once per worker process."""
    content = read_bytes(path)
    if path.endswith(".json"):
        vocabulary, merges, special = read_json(content)
        return Transducer(vocabulary, merges), special
    return Transducer(read_ranks(content)), []
