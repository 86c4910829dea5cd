"""Byte-level BPE encoding and decoding of text columns."""

from __future__ import annotations

import codecs
import hashlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fixturelab.llm import bpe
from fixturelab.llm.worker_memory import keep_only

BLOCK = 1 << 16


class Codec:
    """Encodes texts with a rank file's transducer and decodes ids as a stream."""

    def __init__(self, path: str):
        self.transducer, _ = bpe.load_transducer(path)
        self.words = bpe.Words(lambda match: array("I", self.transducer.encode(match)).tobytes(), b"".join)

    def encode(self, text: str) -> array:
        """Token ids as unsigned 32-bit numbers."""
        return array("I", b"".join(map(self.words.__getitem__, bpe.pieces(text))))

    def decode(self, ids: Sequence[int]) -> Iterator[str]:
        """Text of a stream of ids, block by block.

        A character whose bytes lie in two tokens is held back by the UTF-8 state machine until it
        is whole; bytes that no character starts with or ends on become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        bytes_of = self.transducer.tokens.__getitem__
        for start in range(0, len(ids), BLOCK):
            yield machine.decode(b"".join(map(bytes_of, ids[start:start + BLOCK])))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    return Codec(path)


def own_codec(path: str) -> Codec:
    """The codec of a worker process, which then holds no other operator's caches."""
    keep_only(load_codec, bpe.load_transducer)
    return load_codec(path)


def encode_column(text: Column, path: str) -> Column:
    """Token ids of a text column as an array; null counts as empty."""

    @F.arrow_udf("array<bigint>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = own_codec(path)
        return pa.array([codec.encode(t or "").tolist() for t in texts.to_pylist()], pa.list_(pa.int64()))

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """Text of a column of token ids; null gives null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = own_codec(path)
        return pa.array([None if r is None else "".join(codec.decode(r)) for r in rows.to_pylist()], pa.string())

    return decode(ids)


def round_trip_column(text: Column, path: str, with_ids: bool = False) -> Column:
    """Encode and decode a text column; a struct of ``n_tokens`` and the digests of ids and decoded text.

    The ids themselves are returned (as ``ids``) only if asked for.  Texts are handled one by one,
    so memory is bounded by the longest.  Null counts as empty.
    """
    kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    def round_trip(texts: pa.Array) -> pa.Array:
        codec, rows, kept = own_codec(path), [], []
        for text in texts:
            ids = codec.encode(text.as_py() or "")
            digest = hashlib.sha256()
            for block in codec.decode(ids):
                digest.update(block.encode())
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), digest.hexdigest()))
            if with_ids:
                kept.append(np.frombuffer(ids, np.int32))
        out = {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), list(zip(*rows)) or [()] * 3)}
        if with_ids:
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            out["ids"] = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *kept]))
        return pa.StructArray.from_arrays(list(out.values()), list(out))

    return round_trip(text)
