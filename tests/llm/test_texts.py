"""Operators that judge each text on its own, against plain Python or planted cases."""

from __future__ import annotations

import base64
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from made_up import frame, sentence

from loyalflow.llm import credentials, fertility, license_scan, packing, url_rules
from loyalflow.llm.automata import Automaton
from loyalflow.llm.mixing import Letters


def test_quality_counts_and_verdict(spark, tokenizers):
    twice = "one two three four five six\n"
    texts = [sentence(1, 40), twice * 4, "a b c", " ".join(f"{w} |" for w in sentence(2, 40).split())]
    rows = fertility.measure_fertility(frame(spark, texts), f"{tokenizers}/piece_bpe_32k.model").orderBy("doc_id").collect()
    assert [row["n_words"] for row in rows] == [40, 24, 3, 80]
    assert [row["word_chars"] for row in rows] == [len(re.sub(r"\s", "", text)) for text in texts]
    assert [row["n_dup_lines"] for row in rows] == [0, 3, 0, 0]
    assert [row["n_repeat_words"] for row in rows] == [0, 24, 0, 0]
    assert [row["n_symbols"] for row in rows] == [0, 0, 0, 40]
    assert [row["kept"] for row in rows] == [True, False, False, False]


PROSE = {
    "english": "The committee met on Tuesday to discuss the new bridge across the river, which has been delayed twice because of floods. "
    "Residents said that they had waited long enough, and asked the mayor to publish the full report before the summer. The engineers expect that work can begin again in autumn.",
    "vietnamese": "Ủy ban đã họp vào thứ Ba để thảo luận về cây cầu mới bắc qua sông, vốn đã bị trì hoãn hai lần vì lũ lụt. "
    "Người dân nói rằng họ đã chờ đợi đủ lâu và yêu cầu thị trưởng công bố toàn bộ báo cáo trước mùa hè.",
    "greek": "Η επιτροπή συνεδρίασε την Τρίτη για να συζητήσει τη νέα γέφυρα πάνω από το ποτάμι, που έχει καθυστερήσει δύο φορές.",
    "cyrillic": "Комиссия собралась во вторник, чтобы обсудить новый мост через реку, строительство которого уже дважды откладывали "
    "из-за наводнений. Жители сказали, что ждали достаточно долго, и попросили мэра опубликовать полный отчёт до лета.",
    "korean": "위원회는 화요일에 모여 강을 가로지르는 새 다리에 대해 논의했다. 이 다리는 홍수 때문에 두 번이나 늦어졌다. 주민들은 충분히 오래 기다렸다고 말했다.",
    "arabic": "اجتمعت اللجنة يوم الثلاثاء لمناقشة الجسر الجديد فوق النهر الذي تأخر مرتين بسبب الفيضانات. وقال السكان إنهم انتظروا بما يكفي.",
}


def test_bands_reject_encoded_text_and_keep_prose(spark, tokenizers):
    # The encoded and wrongly decoded texts are made up for this test.
    data = np.random.default_rng(0)
    encoded = [" ".join(base64.b64encode(data.bytes(size)).decode() for _ in range(40)) for size in (9, 57)]
    encoded.append(" ".join(base64.b64encode(sentence(k, 9).encode()).decode() for k in range(20)))
    garbled = [PROSE[name].encode().decode("latin-1") for name in ("vietnamese", "cyrillic", "korean")]
    rows = fertility.measure_fertility(frame(spark, [*PROSE.values(), *encoded, *garbled]), f"{tokenizers}/piece_bpe_32k.model").orderBy("doc_id").collect()
    assert min(row["n_tokens"] for row in rows) >= 50 and not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [True] * len(PROSE) + [False] * 6


def test_short_texts_are_judged_by_the_vocabulary_too(spark, tokenizers):
    data = np.random.default_rng(1)
    # Made-up texts of 10 to 15 words: encoded bytes, a table, and a plain sentence.
    encoded = [" ".join(base64.b64encode(data.bytes(6)).decode() for _ in range(12)) for _ in range(5)]
    table = "| item | price | stock |\n| cup | 4 | 12 |\n| mug | 5 | 9 |"
    rows = fertility.measure_fertility(frame(spark, [*encoded, table, PROSE["english"][:80]]), f"{tokenizers}/piece_bpe_32k.model").orderBy("doc_id").collect()
    assert [row["kept"] for row in rows] == [False] * 6 + [True] and not any(row["base_failed"] for row in rows)


def test_kept_rows_are_those_with_the_verdict(odd_documents, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    kept = fertility.keep_fluent(odd_documents, file)
    assert kept.schema == odd_documents.schema
    want = fertility.measure_fertility(odd_documents, file).where("kept").select("doc_id")
    assert sorted(kept.select("doc_id").collect()) == sorted(want.collect())


def test_licenses_are_found_where_they_stand(spark):
    notice = license_scan.TEMPLATES[1].text
    texts = [f"{sentence(3, 30)} Released under the MIT License. {sentence(4, 9)}", f"{sentence(5, 50)} {notice}", sentence(6, 90)]
    rows = license_scan.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(x) for x in row["names"]] for row in rows] == [[("mit", 33)], [], []]
    assert [(x["label"], x["first_word"], x["score"]) for x in rows[1]["notices"]] == [("mit", 50, 1.0)]
    assert rows[2]["notices"] == []


def _hex(seed: int, length: int) -> str:
    """A made-up credential."""
    return "".join(np.random.default_rng(seed).choice(list("0123456789abcdef"), length))


def test_inferred_format_tells_credentials_from_words():
    known = Automaton(_hex(k, 20 + k % 20) for k in range(300))
    words = Automaton("".join(sentence(k, 6).split()) for k in range(300))
    score = lambda text: known.bits(text) - words.bits(text)
    assert min(score(_hex(k, 24)) for k in range(1000, 1100)) > 20
    assert max(score("".join(sentence(k, 6).split())) for k in range(1000, 1100)) < 0


def test_credentials_with_and_without_a_name(spark):
    # All credentials here are made up for this test.
    named = [f"{sentence(k, 20)} password={_hex(k, 18)} {''.join(sentence(k, 8).split())}" for k in range(60)]
    bare = _hex(999, 20)
    found = credentials.find_credentials(frame(spark, [*named, f"see {bare} there"])).orderBy("doc_id").collect()
    assert all([x["kind"] for x in row["spans"]] == ["assign"] for row in found[:-1])
    assert [(x["kind"], x["first"], x["end"]) for x in found[-1]["spans"]] == [("format", 4, 24)]


def test_packed_ids_are_those_of_the_whole_text(spark, tokenizers):
    from tokenizers import Tokenizer

    file, texts = f"{tokenizers}/word_bpe_49k.json", [sentence(k, 5 + 40 * k) + " it's <|endoftext|> É." for k in range(30)]
    rows = packing.pack_documents(frame(spark, texts), file, capacity=256, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(file)
    for k, text in enumerate(texts):
        pieces = sorted((row for row in rows if row["doc_id"] == k), key=lambda row: row["start"])
        ids = [x for row in pieces for x in row["ids"]]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert all(row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes()) for row in pieces)
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.1 * sum(row["length"] for row in rows) / 256 + 1


def test_words_are_encoded_once(tokenizers, monkeypatch):
    encode = packing.WordEncoder((Path(tokenizers) / "word_bpe_49k.json").read_text(encoding="utf-8"))
    words = pa.array(["some", "Words,", "x1", "some<"])
    ids = encode(words)
    with monkeypatch.context() as patch:
        patch.setattr(encode, "full", object())
        patch.setattr(encode, "simple", object())
        assert encode(words) == ids
    monkeypatch.setattr(packing, "KEPT_WORDS", 2)
    assert encode(pa.array(["other", "some"]))[1] == ids[0] and len(encode.known) == 2


def test_few_open_sequences_close_the_fullest_first():
    packer = packing.BestFit(capacity=10, limit=2)
    assert [packer.place(n) for n in (4, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes itself
    assert [packer.place(n) for n in (2, 6)] == [(1, 7), (0, 4)]


def test_packing_leaves_few_gaps_though_sequences_close_early():
    lengths = np.minimum(np.random.default_rng(0).lognormal(6, 1, 150_000).astype(np.int64) + 1, packing.CAPACITY)
    packer, placed = packing.BestFit(packing.CAPACITY, packing.OPEN_SEQUENCES), []
    for first in range(0, len(lengths), packing.PIECES_TOGETHER):
        placed.append(packer.place_together(lengths[first : first + packing.PIECES_TOGETHER]))
    sequence, offset = np.concatenate(placed).T
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    starts_anew = np.diff(sequence[order]) > 0
    assert (offset[order][1:] == np.where(starts_anew, 0, ends[:-1])).all() and ends.max() <= packing.CAPACITY
    with_room = (np.bincount(sequence, lengths) < packing.CAPACITY).sum()
    assert with_room > packer.n_open  # the others closed before they were full
    assert packer.sequences <= 1.001 * lengths.sum() / packing.CAPACITY + 1



@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("http://A.Example.NET/en/1?x=/de/", "example.net/en/", "allow"),
        ("http://example.net/de/", "net/", "block"),
        ("http://example.net", None, "allow"),
        ("http://notexample.com/de/x", None, "allow"),
        ("https://m.example.com/de/x#y", "example.com/de/", "block"),
        ("example.com/de/", None, "allow"),
        (None, None, "allow"),
    ],
)
def test_longest_rule_decides(spark, url, rule, verdict):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")], "host string, path string, verdict string"
    )
    row = url_rules.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), rules).first()
    assert (row["rule"], row["verdict"]) == (rule, verdict)


def test_spelling_tables_hold_no_whole_words():
    letters = Letters.of(pa.array(["abcdefg", "xyzdefg"]), np.zeros(2, np.int64))
    assert (letters.contexts[:, 7] == letters.contexts[:, 15]).all()
