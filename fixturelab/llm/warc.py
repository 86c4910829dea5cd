"""WARC archives of web pages with a two-level capture index.

Records are separate gzip members, so each can be read alone.  The index sorts captures by their
reversed-host URL key (``org,example,www)/path``) and packs them into compressed blocks; each index
file ends with a sparse directory of its blocks.  A lookup finds the index file by its key range,
binary-searches the directory, reads one block, and then one range of one archive.

Files are named anew by every task attempt and count only if the attempt's rows arrive, so repeated
tasks do no harm.  Paths go through Arrow's file systems and may lie in any store those reach.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import os
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.llm.tables import materialise
from fixturelab.session import shared_dir

CAPTURES_PER_BLOCK = 3000
CAPTURE = "key string, page_id long, archive string, offset long, length long"
BATCH = 2000
#: Range reads cost far more than their small rows suggest, so tasks are sized by records.
RECORDS_PER_TASK = 10_000


def url_key(url: str | None) -> str:
    """Host labels in reverse, then port, path and query; without spaces."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").replace(" ", "%20")
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return (key + (f"?{parts.query}" if parts.query else "")).replace(" ", "%20")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Names a record by page and payload, so pages that share an id, or have none, get records of their own."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit with the same HTTP head and no payload."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {''.join((url or '').splitlines())}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(refers_to, digest)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes) -> dict:
    """Headers, HTTP head and payload of a record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), "payload": payload}


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


def _create(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    name = f"{os.urandom(12).hex()}.{ending}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def _read(path: str, offset: int, length: int) -> bytes:
    return _open(path).read_at(length, offset)


@lru_cache(maxsize=8)
def _open(path: str) -> pa.NativeFile:
    store, inner = _store(path)
    return store.open_input_file(inner)


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)


_CAPTURE_NAMES = ["key", "page_id", "archive", "offset", "length"]
_CAPTURE_KINDS = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; return the captures, stored.

    Of equal payloads, the page with the smallest id holds the payload and the others revisit it.
    Null html is an empty payload.  A null id never holds a payload for others.  Pages that share an
    id, or have none, are told apart by their payloads.  Records are dated when the writing starts.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    digests = pages.select("page_id", digest.alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = materialise(digests.join(first, "digest").where("not (page_id <=> refers_to) and refers_to is not null")
                           .select(F.col("page_id").alias("id"), F.col("digest").alias("payload"), "refers_to").distinct(), "revisits")
    marked = pages.select("page_id", "url", "html", digest.alias("digest")).join(
        revisits.hint("shuffle_hash"), F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("payload")),
        "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def captures():
            name, out, at = None, None, 0
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c for c in batch.columns)):
                    page_id, url = page_id.as_py(), url.as_py()
                    if out is None:
                        name, out = _create(folder, "warc.gz")
                    member = gzip.compress(record(page_id, url, (html.as_py() or "").encode(), refers_to.as_py(), date), 5, mtime=0)
                    out.write(member)
                    yield url_key(url), page_id, name, at, len(member)
                    at += len(member)
            if out is not None:
                out.close()

        yield from _batches(captures(), _CAPTURE_NAMES, _CAPTURE_KINDS)

    return materialise(marked.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted index files; return one row per file: its path and first and last key, stored."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = out = None
        directory, lines, at, first, last = [], [], 0, None, None

        def flush():
            nonlocal at, lines
            block = zlib.compress("\n".join(json.dumps(line) for line in lines).encode(), 6)
            out.write(block)
            directory.append([lines[0][0], lines[-1][0], at, len(block)])
            at, lines = at + len(block), []

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, out = _create(folder, "idx")
                    first = line[0]
                lines.append(line)
                last = line[0]
                if len(lines) == CAPTURES_PER_BLOCK:
                    flush()
        if out is not None:
            if lines:
                flush()
            ending = zlib.compress(json.dumps(directory).encode(), 6)
            out.write(ending + len(ending).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (name, first, last)],
                                             ["path", "first_key", "last_key"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialise(ordered.mapInArrow(write, "path string, first_key string, last_key string"), "index-files")


@lru_cache(maxsize=8)
def _directory(path: str) -> list[list]:
    size = _open(path).size()
    length = int.from_bytes(_read(path, size - 8, 8), "little")
    return json.loads(zlib.decompress(_read(path, size - 8 - length, length)))


@lru_cache(maxsize=2)
def _block(path: str, offset: int, length: int) -> tuple[list[str], list[list]]:
    lines = [json.loads(line) for line in zlib.decompress(_read(path, offset, length)).decode().split("\n")]
    return [line[0] for line in lines], lines


def captures_of(path: str, key: str) -> Iterator[list]:
    """Captures of a URL key in one index file: binary search of the directory, then of the block."""
    directory = _directory(path)
    for _, _, offset, length in directory[bisect_left(directory, key, key=lambda b: b[1]):
                                          bisect_right(directory, key, key=lambda b: b[0])]:
        keys, lines = _block(path, offset, length)
        yield from lines[bisect_left(keys, key):bisect_right(keys, key)]


def look_up(urls: DataFrame, index_files: DataFrame, url_col: str = "url") -> DataFrame:
    """All captures of the given URLs, each once.

    The driver holds one row per index file, whose number is that of the partitions the index was
    written from, not that of the pages.
    """
    files = sorted(tuple(r) for r in index_files.select("first_key", "last_key", "path").collect())

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def asked():
            for batch in batches:
                for url in batch.column(0).to_pylist():
                    key = url_key(url)
                    for _, _, path in files[bisect_left(files, key, key=lambda f: f[1]):
                                            bisect_right(files, key, key=lambda f: f[0])]:
                        yield path, key

        yield from _batches(asked(), ["path", "key"], [pa.string(), pa.string()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (tuple(line) for batch in batches for path, key in zip(*(c.to_pylist() for c in batch.columns))
                 for line in captures_of(path, key))
        yield from _batches(found, _CAPTURE_NAMES, _CAPTURE_KINDS)

    keys = urls.select(url_col).distinct().mapInArrow(choose, "path string, key string").distinct()
    return keys.repartitionByRange("path", "key").sortWithinPartitions("path", "key").mapInArrow(search, CAPTURE)


def read_captures(captures: DataFrame) -> DataFrame:
    """Read the records of ``captures`` by range, in archive order, with their payloads' digests."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for page_id, archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                    found = parse_record(gzip.decompress(_read(archive, offset, length)))
                    fields = found["fields"]
                    digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                    if refers_to is None and payload_digest(found["payload"]) != digest:
                        raise ValueError(f"damaged record at {offset} of {archive}")
                    yield (page_id, int(found["http"]["Content-Length"]), digest, fields["WARC-Type"],
                           int(refers_to.split(":")[2]) if refers_to else None, fields.get("WARC-Target-URI"))

        yield from _batches(records(), names, kinds)

    captures = materialise(captures.select("page_id", "archive", "offset", "length"), "to-read")
    tasks = -(-captures.count() // RECORDS_PER_TASK) or 1
    ordered = captures.repartitionByRange(tasks, "archive", "offset")
    return ordered.sortWithinPartitions("archive", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archive_folder(df: DataFrame, name: str) -> str:
    """A new folder for archives or index files in the cluster's shared folder."""
    folder = shared_dir(df.sparkSession, name)
    return folder if "://" in folder or folder.startswith("/") else os.path.abspath(folder)
