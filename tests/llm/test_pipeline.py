"""The whole pipeline on made-up documents, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from made_up import sentence


def _prose(seed):
    """Lines of made-up words that a vocabulary takes for prose."""
    return "\n".join(sentence(1000 * seed + k, 12) + "." for k in range(12))


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    item = sentence(7777, 40)
    passage = "\n".join(sentence(8000 + k, 30) for k in range(3))
    texts = {k: _prose(k) for k in range(10)}
    texts[10] = " ".join(f"{word} |" for word in sentence(10, 60).split())  # a broken table
    texts[11] = "too short"
    texts[12] = None
    # A near copy: no 50 words in a row are equal, but most runs of five words are.
    texts[13] = "\n".join(f"changed {line.split(' ', 1)[1]}" if k in (4, 9) else line for k, line in enumerate(texts[3].split("\n")))
    texts[14] = f"{_prose(14)}\n{item}\n{_prose(15)}"
    texts[16], texts[17] = f"{_prose(16)}\n{passage}", f"{_prose(17)}\n{passage}"
    rows = [(k, text, "en", "s", len(text or "")) for k, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, now = {}, docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, now, str(tmp_path)).write.parquet(str(tmp_path / f"stage{number}"))
        now = spark.read.parquet(str(tmp_path / f"stage{number}"))
        left[name] = sorted(row["doc_id"] for row in now.select("doc_id").collect())
        if name != "packing":
            assert now.columns == docs.columns
    assert left == {
        "quality rules": [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 13, 14, 16, 17],
        "line dedup": [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 13, 14, 16, 17],
        "near duplicates": [*range(10), 14, 16, 17],
        "benchmark decontamination": [*range(10), 16, 17],
        "packing": [*range(10), 16, 17],
    }
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(str(tmp_path / "stage3")).collect()}
    assert passage in texts[16] and passage not in texts[17]
