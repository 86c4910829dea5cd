"""Stages of the corpus pipeline on documents whose ids are missing or shared."""

import pytest

import corpus_pipeline
from fixturelab.llm import chunks, exact, suffixes
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
#: Made-up texts of many different words.
A, B, C = (" ".join(f"{letter}{i * i % 997}x" for i in range(150)) for letter in "abc")


@pytest.fixture(scope="module")
def shared_ids(spark):
    rows = [(None, A), (None, B), (1, A), (2, C), (2, "Another short text"), (3, C), (4, None), (2, C)]
    return spark.createDataFrame([(i, t, None, "s") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_each_text, corpus_pipeline.one_of_near_copies])
def test_dedup_keeps_every_text_once(spark, shared_ids, stage):
    left = stage(spark, shared_ids, "")
    assert left.columns == shared_ids.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted(
        [(1, A), (0, B), (2, C), (2, "Another short text"), (4, "")])


def test_copies_are_found_though_an_id_has_other_texts_too(shared_ids):
    rows = exact.exact_duplicates(shared_ids, F.col("doc_id") == 3).where("doc_id = 3").collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in rows] == [(2, 3, False)]


def test_repeats_are_cut_from_their_own_row_only(shared_ids):
    left = sorted((r.doc_id or 0, r.text or "") for r in chunks.without_repeats(shared_ids).collect())
    assert left == sorted([(0, ""), (0, B), (1, A), (2, C), (2, ""), (2, "Another short text"), (3, ""), (4, "")])
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in suffixes.repeated_bytes(shared_ids).collect())
    assert found == sorted([(0, len(A), len(A)), (0, len(B), 0), (1, len(A), 0), (2, len(C), 0), (2, len(C), len(C)),
                            (2, 18, 0), (3, len(C), len(C)), (4, 0, 0)])


def test_documents_stay_if_no_language_can_be_learnt(spark, tokenizers_dir):
    docs = spark.createDataFrame([(1, "Plain words", None, "s"), (None, "é", "fr", "s"), (3, "12 !?", None, "s"),
                                  (4, None, "en", "s")], SCHEMA)
    assert {r.text for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {"Plain words", "é"}


def test_missing_labels_are_filled_with_the_language_found(spark, tokenizers_dir):
    # Made-up documents: two labelled ones for each language, two without a label and one without letters.
    en, de = "the cat and the dog went to the house", "der Hund und die Katze gingen nach dem Haus"
    rows = [(i, text, lang, "s") for i, (text, lang) in enumerate([(en, "en"), (de, "de")] * 8)]
    docs = spark.createDataFrame([*rows, (100, "the dog and the house", None, "s"), (101, "die Katze und der Hund", None, "s"),
                                  (102, "12 !?", "en", "s")], SCHEMA)
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.lang for r in left.collect()} == {r[0]: r[2] for r in rows} | {100: "en", 101: "de"}
