"""Operators that compare texts with each other, against brute force on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import zstandard
from made_up import frame, sentence
from pyspark.sql import functions as F

from loyalflow.llm import components, decontaminate, language_model, line_runs, near_duplicates, warc
from loyalflow.llm.components import connected_components


def _windows(text: str, width: int) -> list[tuple[str, ...]]:
    words = text.lower().split()
    return [tuple(words[k : k + width]) for k in range(len(words) - width + 1)] if len(words) >= width else [tuple(words)] * bool(words)


def test_passages_equal_a_search_for_every_window(spark):
    items = [sentence(k, n) for k, n in enumerate((30, 12, 4, 1, 30))]
    texts = [
        sentence(50, 80),
        f"{sentence(51, 20)} {' '.join(items[0].split()[5:20])}, {sentence(52, 9)}",
        f"{items[1].upper()} {sentence(53, 5)} {items[2]}",
        " ".join(items[4].split()[:9]),
    ]
    rows = decontaminate.find_passages(frame(spark, texts), frame(spark, items), item="doc_id").orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words, hit, found = text.lower().replace(",", "").split(), set(), set()
        for k, item in enumerate(items):
            for window in _windows(item, 10):
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(k)
        assert (row["n_words"], row["n_hit"], set(row["items"])) == (len(words), len(hit), found)


def test_later_copies_of_line_runs_go(spark):
    passage = "\n".join(sentence(k, 20) for k in range(5))
    short = sentence(90, 10)
    texts = [f"{sentence(91, 9)}\n{passage}\n{short}", f"{short}\n{passage}\n\n{sentence(92, 9)}", f"{sentence(93, 9)}\n{short}"]
    rows = line_runs.delete_repeated_runs(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == [texts[0], f"{short}\n\n{sentence(92, 9)}", texts[2]]


def test_padding_between_words_is_no_word(spark):
    header = (" " * 50).join(["item", "price", "stock"])
    texts = [f"{sentence(k, 9)}\n{header}\n{sentence(k + 10, 9)}" for k in range(3)]
    rows = line_runs.delete_repeated_runs(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == texts


def test_copies_that_overlap_the_first_leave_it_whole(spark):
    a, b = sentence(1, 25), sentence(2, 25)
    texts = ["\n".join(["top", a, a, a, a, "end"]), "\n".join([b, "one", *[b, a] * 3, "two"])]
    rows = line_runs.delete_repeated_runs(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == ["\n".join(["top", a, a, "end"]), "\n".join([b, "one", b, a, "two"])]


def test_line_runs_of_a_repeated_row_go(spark):
    passage = "\n".join(sentence(k, 20) for k in range(5))
    docs = frame(spark, [f"{sentence(91, 9)}\n{passage}", f"{passage}\n{sentence(92, 9)}"])
    rows = line_runs.delete_repeated_runs(docs.union(docs.where("doc_id = 1"))).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == [f"{sentence(91, 9)}\n{passage}", sentence(92, 9), sentence(92, 9)]


def test_near_duplicates_equal_exact_links(spark):
    chosen, texts = random.Random(0), []
    for k in range(12):
        words = sentence(k, 120).split()
        for _ in range(k):
            copy = list(words)
            for _ in range(chosen.randint(0, 8)):
                copy[chosen.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [set(_windows(text, 5)) for text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if x == old else x for x in group]
    rows = near_duplicates.group_near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row["component_id"] for row in rows] == group
    assert [row["n_shingles"] for row in rows] == [len(x) for x in sets]


def test_near_duplicates_confirm_each_pair_once(spark, monkeypatch):
    chosen, texts, seen = random.Random(1), [], []
    for k in range(30):
        copy = sentence(k % 3, 120).split()
        for _ in range(chosen.randint(0, 12)):
            copy[chosen.randrange(len(copy))] = f"changed{k}"
        texts.append(" ".join(copy))
    confirmed = near_duplicates._confirmed

    def watched(pairs, *others):
        seen.extend((bytes(row["a"]), bytes(row["b"])) for row in pairs.collect())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_confirmed", watched)
    near_duplicates.group_near_duplicates(frame(spark, texts)).count()
    assert seen and len(seen) == len(set(seen))


@pytest.mark.parametrize("one_task", [0, 1000])
def test_components_of_a_chain_and_a_star(spark, monkeypatch, one_task):
    monkeypatch.setattr(components, "ONE_TASK", one_task)
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 150)] + [(7, 7), (3, 2)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == {**dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 150), 100)}


def test_archives_keep_one_of_equal_bodies(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x" * 2000), (2, None, "x" * 2000), (3, "v\n", "short"), (4, "w", "short")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path))
    rows = {row["record_id"]: row for row in warc.read_archives(spark, str(tmp_path)).collect()}
    assert rows["urn:page:1"]["record_type"] == "revisit" and rows["urn:page:1"]["refers_to"] == "urn:page:2"
    assert rows["urn:page:1"]["payload_bytes"] == 2000 and rows["urn:page:1"]["payload_digest"] == rows["urn:page:2"]["payload_digest"]
    assert [bytes(rows[f"urn:page:{k}"]["payload"]) for k in (2, 3, 4)] == [b"x" * 2000, b"short", b"short"]


def test_broken_archives_are_reported(spark, tmp_path):
    # The records are broken on purpose.
    good = b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    frames = [zstandard.compress(raw) for raw in (good, good.replace(b"Length: 2", b"Length: 9"), b"junk", good)]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames)[:-4])
    faults = [row["fault"] for row in warc.read_archives(spark, str(tmp_path)).orderBy("offset").collect()]
    assert faults[0] is None and faults[1] == "content length 9 of 2 bytes" and faults[2] == "not a WARC record"
    assert faults[-1] == "the last record is cut off"


def test_model_beats_word_frequencies_on_new_texts(spark):
    # Two made-up languages; a model that tells them apart knows half of the words can't follow.
    texts = [sentence(k, 200)[:: 1 if k % 2 else -1] for k in range(300)]
    docs = frame(spark, texts).withColumn("learn", F.col("doc_id") % 10 != 0)
    rows = [row for row in language_model.score_texts(docs, "learn").collect() if not row["learn"]]
    assert sum(row["score"] for row in rows) > 0.95 * sum(row["base_score"] for row in rows)

    seen = Counter(word for k, text in enumerate(texts) if k % 10 for word in [*text.split(), None])
    total = sum(seen.values())
    for row in rows:
        words = [*texts[row["doc_id"]].split(), None]
        want = sum(math.log10((seen[word] + 0.1) / (total + 0.1 * (len(seen) + 1))) for word in words)
        assert row["base_score"] == pytest.approx(want)
        assert (row["n_tokens"], row["n_known"]) == (201, sum(seen[word] > 0 for word in words))


def test_model_knows_the_order_of_words(spark):
    texts = [sentence(k % 20, 200) for k in range(100)]
    known = sentence(3, 200).split()
    shuffled = random.Random(0).sample(known, len(known))
    docs = frame(spark, [*texts, " ".join(known), " ".join(shuffled)]).withColumn("learn", F.col("doc_id") < 100)
    rows = {row["doc_id"]: row for row in language_model.score_texts(docs, "learn").collect()}
    assert rows[100]["base_score"] == pytest.approx(rows[101]["base_score"])
    assert rows[100]["score"] > 0.5 * rows[101]["score"]


def test_ends_of_texts_without_frequent_words_count_once(spark):
    texts = [None, "", None, sentence(1, 50), sentence(2, 50)]
    docs = frame(spark, texts).withColumn("learn", F.lit(True))
    seen = Counter(word for text in texts for word in [*(text or "").split(), None])
    scale = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for row in language_model.score_texts(docs, "learn").collect():
        words = [*(texts[row["doc_id"]] or "").split(), None]
        assert row["base_score"] == pytest.approx(sum(math.log10((seen[word] + 0.1) / scale) for word in words))


def test_spelling_and_weights_are_fitted_to_every_word(spark):
    words = spark.createDataFrame([(0, "abc", 300_000), (1, "de", 500_000)], "group long, word string, n long")
    assert language_model._learned(words).seen.sum() == 6 * (4 * 300_000 + 3 * 500_000)

    n = 150_000
    chance = np.random.default_rng(1).random((5, n))
    explained = language_model._words_explained(chance, np.ones((4, n), bool), np.arange(n) % 7)
    assert explained.sum() == pytest.approx(n)
