"""Every operator gives each odd row one defined result and survives an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loyalflow.llm import (
    credentials,
    decontaminate,
    fertility,
    language_model,
    license_scan,
    line_runs,
    near_duplicates,
    packing,
    warc,
)

OPERATORS = {
    "fertility": lambda docs, d: fertility.measure_fertility(docs, f"{d}/piece_bpe_32k.model"),
    "passages": lambda docs, d: decontaminate.find_passages(docs, docs, item="doc_id"),
    "licenses": lambda docs, d: license_scan.scan_licenses(docs),
    "lines": lambda docs, d: line_runs.delete_repeated_runs(docs),
    "credentials": lambda docs, d: credentials.find_credentials(docs),
    "near duplicates": lambda docs, d: near_duplicates.group_near_duplicates(docs),
    "language model": lambda docs, d: language_model.score_texts(docs.withColumn("learn", F.col("doc_id") % 2 == 0), "learn"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(odd_documents, no_documents, tokenizers, name):
    rows = OPERATORS[name](odd_documents, tokenizers).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(row["doc_id"] for row in odd_documents.select("doc_id").collect())
    assert OPERATORS[name](no_documents, tokenizers).collect() == []


def test_packing_has_a_piece_of_every_row(odd_documents, no_documents, tokenizers):
    pieces = packing.pack_documents(odd_documents, f"{tokenizers}/word_bpe_49k.json").where("piece = 0").collect()
    assert len(pieces) == odd_documents.count()
    assert {row["length"] for row in pieces if row["doc_id"] < 3} == {1}
    assert packing.pack_documents(no_documents, f"{tokenizers}/word_bpe_49k.json").count() == 0


def test_archives_hold_every_row(spark, odd_documents, no_documents, tmp_path):
    for name, docs, rows in (("odd", odd_documents, odd_documents.count()), ("none", no_documents, 0)):
        warc.write_archives(docs.withColumn("url", F.lit(None).cast("string")), str(tmp_path / name), key="doc_id", body="text")
        found = warc.read_archives(spark, str(tmp_path / name)).collect()
        assert len(found) == rows
        assert all(row["fault"] is None for row in found)
