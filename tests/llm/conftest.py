"""Small made-up documents that the corpus operators are tested on."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from made_up import EMPTY_TABLE, frame, sentence

@pytest.fixture(scope="session")
def odd_texts():
    long = "\n".join(sentence(k, 12) for k in range(400))
    return [None, "", " \n\t\n ", "word", "é ß 日本語 ☃", "a\x00b\x1c c", long, long, sentence(7, 60), sentence(7, 60).upper(), "=" * 5000]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Null, empty, tiny, long and equal texts, and one row twice."""
    rows = frame(spark, odd_texts)
    return rows.union(rows.where("doc_id = 8"))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], EMPTY_TABLE)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
