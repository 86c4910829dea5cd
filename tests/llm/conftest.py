import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and blank texts, copies, a repeated row, a long text, an extra column."""
    words = [f"word{i * i % 9973} and" for i in range(3000)]
    rows = [(1, "The cat sat on the mat, and the dog sat by the door all day long."), (2, None), (3, ""), (4, " \n\t "),
            (5, "The cat  sat on the mat, and the dog sat by the door all day long."), (6, " ".join(words)),
            (7, "Neu! " + " ".join(words[:400])), (8, "日本語のテキスト 😀 é"), (8, "日本語のテキスト 😀 é"), (9, "12 34 !!"),
            (10, " ".join(words[:400]) + " Ende")]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, start string, shard int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
