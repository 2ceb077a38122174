"""Made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, `class` string"
EMPTY_TABLE = "doc_id long, text string"


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(["ka", "lo", "mi", "ren", "tu", "sha", "vo"], k=chosen.randint(1, 4))) for _ in range(words))


def frame(spark, texts):
    """Documents with these texts, numbered from 0, and extra columns named like inner ones."""
    rows = [(i, text, None, "s", None, "k", "r", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
