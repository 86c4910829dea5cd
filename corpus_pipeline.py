"""Turns raw documents into token ids for training, in five stages.

Documents without a recognisable language go, then exact and near copies, then documents that hold
benchmark passages; what is left is encoded.  Every stage takes the documents that the one before
has kept and is stored before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.llm import codec, decontaminate, exact, jobs, language, simhash
from fixturelab.llm.tables import ROW, keep_rows, materialise, with_row_key
from fixturelab.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tell every document's language: drop those that have none, and label those that lack a label.

    Documents without text or without a letter have no language.  The others stay, and a null ``lang``
    becomes the language found, so that later users can choose by it.  Where no document teaches a
    language, null labels stay null.
    """
    model = language.fit(docs.where(~jobs.held_out()), jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    told = docs.withColumn("_told", language.language_column(F.col("text"), model)["lang_pred"])
    return (told.where(F.col("_told") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "_told"))
            .select(*[F.col(c) for c in docs.columns]))


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    docs = with_row_key(docs)
    found = exact.exact_duplicates(docs, exact.arrives_later(F.col(ROW)), ROW)
    return keep_rows(docs, found, F.col("kept"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    docs = with_row_key(docs)
    return keep_rows(docs, simhash.near_duplicates(docs, ROW), F.col(ROW) == F.col("component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]), "_found")
    return found.where("_found.n_hit = 0").select(*[F.col(c) for c in docs.columns])


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with whether decoding them gives the text back."""
    done = codec.round_trip_column(F.col("text"), jobs.tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=True)
    return docs.select("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
                       done.alias("r")).select(
        "doc_id", "lang", "source", "r.n_tokens", "r.ids", (F.col("text_sha256") == F.col("r.decoded_sha256")).alias("lossless"))


STAGES = [
    ("language identification", known_language),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
