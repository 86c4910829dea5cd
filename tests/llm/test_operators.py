"""Corpus operators against brute force, the tokenizer libraries and exact round trips, on small odd rows."""

import functools
import hashlib
import os
import re
from array import array

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fixturelab.llm import (bpe, chunks, codec, decontaminate, exact, hilbert, language, simhash, suffixes, token_counts,
                            warc, worker_memory)
from fixturelab.llm.components import connected_components


def _texts(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_hilbert_curve_visits_every_cell_in_single_steps(spark):
    point = F.array(*[F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).cast("int") for i in range(3)])
    rows = spark.range(512).select(point.alias("p")).withColumn("h", hilbert.hilbert_index(F.col("p"), 3, 3)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert {sum(abs(a - b) for a, b in zip(x.p, y.p)) for x, y in zip(rows, rows[1:])} == {1}


def test_shards_are_even_and_slots_gapless(odd_docs, no_docs):
    rows = hilbert.hilbert_shards(odd_docs, ["start", "doc_id"], "doc_id", 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [2, 3, 3, 3]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert hilbert.hilbert_shards(no_docs, ["start", "doc_id"], "doc_id", 4).count() == 0


def test_encoding_equals_the_library(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(bpe.read_bytes(path)), special_tokens={})
    ids = {i: array("I", library.encode_ordinary(t)) for i, t in _texts(odd_docs)}
    rows = odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), codec.encode_column(F.col("text"), path).alias("ids"),
                           codec.round_trip_column(F.col("text"), path, with_ids=True).alias("r"))
    for r in rows.withColumn("back", codec.decode_column(F.col("ids"), path)).collect():
        assert r.ids == r.r.ids == ids[r.doc_id].tolist() and r.back == r.text
        assert r.r.ids_sha256 == hashlib.sha256(ids[r.doc_id].tobytes()).hexdigest()
        assert r.r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
    assert no_docs.select(codec.round_trip_column(F.col("text"), path)).count() == 0


def test_token_counts_do_not_depend_on_chunks(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = sorted((i, len(library.encode(t, add_special_tokens=False).ids)) for i, t in _texts(odd_docs))
    for size in (7, 1000, token_counts.CHUNK):
        counted = token_counts.count_tokens(odd_docs, path, chunk=size)
        assert sorted((r.doc_id, r.n_tokens) for r in counted.collect()) == expected
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_fuse_filter_holds_its_keys():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 20_000):
        keys = rng.integers(-2**63, 2**63 - 1, n)
        built = exact.build_filter(keys)
        assert exact.ask_filter(built, keys).all()
        assert exact.ask_filter(built, rng.integers(-2**63, 2**63 - 1, 20_000)).mean() < 0.02


@pytest.mark.parametrize("new", ["false", "true", "doc_id % 2 = 0", "doc_id > 4"])
def test_equal_texts_form_one_group_whatever_the_batches(odd_docs, new):
    rows = {r.doc_id: r for r in exact.exact_duplicates(odd_docs, F.expr(new)).collect()}
    assert [(rows[i].keep_id, rows[i].group_size) for i in (1, 5, 2, 3, 4, 8)] == [(5, 2), (5, 2), (4, 3), (4, 3), (4, 3), (8, 2)]
    assert sorted(i for i, r in rows.items() if not r.kept) == [1, 2, 3]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_near_links_join_the_same_fingerprints_as_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63 - 1, 30)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in range(400)]
    prints = np.unique(np.concatenate([base, rng.choice(base, 400) ^ np.array(flips, np.uint64).view(np.int64)]))
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 4
    label = prints.copy()
    while (label != (label := np.where(near, label[None, :], 2**63 - 1).min(1))).any():
        pass
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert [roots.get(p, p) for p in prints.tolist()] == label.tolist()


def test_near_copies_of_odd_documents(odd_docs, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert {rows[i].fingerprint for i in (2, 3, 4)} == {0} and rows[4].component_id == 2
    assert rows[5].component_id == 1 and rows[8].component_id == 8
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("block_words", [5, 1000])
def test_benchmark_windows_equal_a_plain_search(spark, odd_docs, block_words):
    items = [("a", "word0 and word1 and word4 and word9 and word16 and word25"), ("b", "DOG sat"), ("c", None), ("d", "!")]
    found = decontaminate.find_passages(odd_docs, spark.createDataFrame(items, "item_id string, text string"),
                                        block_words=block_words)
    rows = {r.doc_id: r for r in found.withColumn("left", decontaminate.cut_passages(F.col("text"), F.col("found"))).collect()}
    assert rows[1].found["items"] == ["b"] and rows[1].found.n_hit == 2
    assert rows[1].left == "The cat sat on the mat, and the  by the door all day long."
    assert rows[6].found["items"] == ["a"] and rows[2].found.n_words == 0 and rows[2].left is None
    assert rows[6].found.n_hit == 11


def test_repeated_bytes_equal_a_plain_search(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for i, text in sorted(_texts(docs)):
        data, hit = text.encode(), bytearray(len(text.encode()))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                hit[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        expected[i] = len(data), sum(hit), len(re.findall(b"\1+", hit))
    assert expected[7][1] > 3000
    rows = suffixes.repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected
    assert suffixes.repeated_bytes(no_docs).count() == 0


def test_suffix_arrays_of_like_size_merge(odd_docs):
    docs = odd_docs.select(F.col("doc_id").alias("id"), "text")
    levels, _ = suffixes.add_batch([], docs.where("id = 6"))
    levels, found = suffixes.add_batch(levels, docs.where("id = 7"))
    assert len(levels) == 2 and found.where("repeat").count() > 0
    large, small = levels
    assert [len(suffixes.compact(x)) for x in ([large, small], [large, large], [large, small, small])] == [2, 1, 2]


def test_chunks_fall_into_step_after_an_insertion(odd_docs, no_docs):
    rows = {r.doc_id: r for r in chunks.without_repeats(odd_docs).collect()}
    assert rows[6].n_removed == 0 and rows[7].n_removed > 0.9 * rows[7].n_bytes and rows[2].text is None
    assert all(len((r.text or "").encode()) == r.n_bytes - r.n_removed for r in rows.values())
    assert chunks.without_repeats(no_docs).count() == 0


def test_archives_give_every_page_back(spark):
    # Made-up pages; one payload holds what looks like another record.
    pages = [(3, "http://www.Example.org:80/a b?q=1", "<p>é</p>"), (1, "https://example.org/", "<p>é</p>"), (2, None, None),
             (4, "http://[bad", ""), (5, "http://example.org/", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.write_archives(df, warc.archive_folder(df, "archives"))
    index = warc.write_index(captures, warc.archive_folder(df, "index"))
    rows = {r.page_id: r for r in warc.read_captures(warc.look_up(df, index)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {
        i: (len((h or "").encode()), warc.payload_digest((h or "").encode())) for i, _, h in pages}
    assert warc.read_captures(warc.look_up(df.where("page_id = 5").select("url"), index)).count() == 2


def test_chunks_end_between_characters_and_phrases_stay(spark):
    # Made-up texts: a long passage in Chinese characters that two documents share, and a short common phrase.
    passage = "".join(chr(0x4E00 + i * i % 5003) for i in range(400))
    phrase = "as everybody in the town had known for years"
    texts = [passage, f"前{phrase} one" + passage[5:] + "後", f"Some say, {phrase}, that it rains", f"Others hold, {phrase}, that it snows"]
    rows = chunks.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(len(r.text.encode()) == r.n_bytes - r.n_removed for r in rows)
    assert {r.doc_id: r.n_removed > 900 for r in rows} == {0: False, 1: True, 2: False, 3: False}
    assert [r.text for r in sorted(rows) if r.doc_id > 1] == texts[2:]


def test_records_carry_a_date_and_an_id_of_their_own():
    # Made-up payloads of two pages that share an id.
    fields = [warc.parse_record(warc.record(7, "http://a.org/", p, None, "2024-05-02T10:00:00Z"))["fields"] for p in (b"x", b"y")]
    assert {f["WARC-Date"] for f in fields} == {"2024-05-02T10:00:00Z"} and len({f["WARC-Record-ID"] for f in fields}) == 2
    revisit = warc.parse_record(warc.record(8, "http://b.org/", b"x", 7, "2024-05-02T10:00:00Z"))["fields"]
    assert revisit["WARC-Refers-To"] == fields[0]["WARC-Record-ID"]


def test_languages_are_told_apart_on_held_out_documents(spark, data_root, tokenizers_dir):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    held = F.col("doc_id") % 4 == 2
    model = language.fit(docs.where(~held), os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"), documents=20)
    rows = docs.where(held).select("lang", language.language_column(F.col("text"), model).alias("r")).collect()
    assert np.mean([r.lang == r.r.lang_pred for r in rows]) > 0.95 and all(0 <= r.r.score <= 1 for r in rows)
    assert [model.predict_all([t])[0] for t in (None, "", "12 !?")] == [("und", 0.0)] * 3


def test_forward_sum_counts_every_segmentation():
    pieces = {b"a": np.array([0.5]), b"b": np.array([0.25]), b"ab": np.array([0.125])}
    assert np.exp(language.Model(["x"], pieces).words([b"ab", b"a", b"aab"])).ravel().tolist() == pytest.approx(
        [0.25, 0.5, 0.5 * 0.25])


def test_long_pieces_count_too(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    assert len(language.load_pieces(path)) == len(bpe.read_ranks(bpe.read_bytes(path)))
    pieces = {b"a": 0.5, b"b": 0.25, b"bababababa": 0.125}
    model = language.Model(["x"], {piece: np.array([p]) for piece, p in pieces.items()})
    whole, single = 0.5 * 0.125, 0.5 * (0.25 * 0.5) ** 5
    assert np.exp(model.words([b"abababababa"])).ravel().tolist() == pytest.approx([whole + single])
    found = language.expected_pieces(b"abababababa", pieces, language.beginnings(pieces))
    assert found[b"bababababa"] == pytest.approx(whole / (whole + single))


def test_a_worker_keeps_the_caches_of_one_operator():
    first, second = (functools.lru_cache(lambda x: [x]) for _ in range(2))
    for cache in (first, second):
        worker_memory.keep_only(cache)
        kept = cache(1)
        worker_memory.keep_only(cache)
        assert cache(1) is kept
    assert (first.cache_info().currsize, second.cache_info().currsize) == (0, 1)
    worker_memory.keep_only()
    assert second.cache_info().currsize == 0


def test_words_of_any_length_are_summed_whole():
    pieces = {b"a": 0.5, b"b": 0.25, b"ab": 0.125}
    word, steps = b"ab" * 3000, 3000
    logs = language.Model(["x"], {piece: np.array([p]) for piece, p in pieces.items()}).words([word, word[:-1]])
    assert logs.ravel().tolist() == pytest.approx([steps * np.log(0.25), (steps - 1) * np.log(0.25) + np.log(0.5)])
    found = language.expected_pieces(word, pieces, language.beginnings(pieces))
    assert found == pytest.approx({b"a": steps / 2, b"b": steps / 2, b"ab": steps / 2})


def test_pages_that_share_an_id_keep_their_payloads(spark):
    # Made-up pages: two without an id and two with the same id, one copy in each pair.
    pages = [(None, "http://a.org/", "A"), (None, "http://b.org/", "B"), (1, "http://c.org/", "A"),
             (2, "http://d.org/", "D"), (3, "http://e.org/", "D"), (3, "http://f.org/", "F"), (0, "http://g.org/", "G"),
             (3, "http://h.org/", "G")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.write_archives(df, warc.archive_folder(df, "archives"))
    rows = sorted((r.url[7], r.record_type, r.refers_to) for r in warc.read_captures(captures).collect())
    assert rows == [("a", "revisit", 1), ("b", "response", None), ("c", "response", None), ("d", "response", None),
                    ("e", "revisit", 2), ("f", "response", None), ("g", "response", None), ("h", "revisit", 0)]


@pytest.mark.parametrize("block_words", [2, 1000])
def test_benchmark_items_without_an_id_are_hit_but_not_named(spark, odd_docs, block_words):
    items = spark.createDataFrame([(None, "dog sat"), ("b", "the mat")], "item_id string, text string")
    rows = {r.doc_id: r.found for r in decontaminate.find_passages(odd_docs, items, block_words=block_words).collect()}
    assert rows[1].n_hit == 4 and rows[1]["items"] == ["b"] and rows[6].n_hit == 0


def test_a_large_batch_is_shared_out_against_a_small_snapshot(spark):
    texts = spark.range(1000).select(F.sha2(F.col("id").cast("string"), 256).alias("text_sha256"))
    old = texts.orderBy("text_sha256").limit(5)
    sizes = [r["count"] for r in exact.dealt_out(texts, 1, 4).groupBy("shard", "part").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 400
    found = {r.text_sha256 for r in exact.screen(texts, exact.snapshot_filters(old, 1), 1, 4).collect()}
    assert {r.text_sha256 for r in old.collect()} <= found and len(found) < 50
