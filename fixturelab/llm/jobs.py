"""Runnable corpus jobs: each reads a stored table whole and applies one operator with its defaults."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.llm import (
    chunks, codec, decontaminate, exact, hilbert, language, mixing, simhash, suffixes, token_counts, warc)
from fixturelab.llm.tables import ROW
from fixturelab.sources.tables import read_table

SHARDS = 8
CONTEXT_TOKENS = 512


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight equal shards, cut from a Hilbert order over source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"]).select(
        "doc_id", "source", "lang", "n_chars",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert.hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "n_chars")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a 512-token context."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    sized = docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    counted = token_counts.count_tokens(sized, tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: token count and both digests."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    done = docs.select("doc_id", codec.round_trip_column(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("r"))
    return done.select("doc_id", "r.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that lie in passages of benchmark items, and which items those are.

    ``n_items`` counts items with an id only, so a document can be contaminated with 0 items.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    benchmark = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    found = decontaminate.find_passages(docs, benchmark).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: one half is the snapshot, the other arrives as a new batch."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return exact.exact_duplicates(docs, exact.arrives_later(F.col("doc_id")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """Documents that no language model learns from: a quarter, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = language.fit(docs.where(~held_out()), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language_column(F.col("text"), model).alias("r"))
    return found.select("doc_id", "held_out", "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or part of it, already holds."""
    return chunks.without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, look every URL up in the index and read its records back."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    captures = warc.write_archives(pages, warc.archive_folder(pages, "archives"))
    index = warc.write_index(captures, warc.archive_folder(pages, "capture-index"))
    return warc.read_captures(warc.look_up(pages, index))


def repeated_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes covered by 100-byte strings that already occur earlier in the corpus."""
    return suffixes.repeated_bytes(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix with source weights 5, 2 and 1 takes of every document, in words."""
    made = mixing.mix(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    taken = made.pieces.groupBy(ROW).agg(F.sum("n_words").alias("taken"))
    return made.documents.join(taken, ROW, "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
