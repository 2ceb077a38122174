"""Find licence notices in texts through a positional index of rare licence words.

The index holds, for every word of the licence templates, the templates and positions it
stands at. Only words that few documents contain are looked up. Each lookup votes for a
template and a place in the text where it would begin; a place that several words agree on is
a candidate, and it counts when the template's key phrases stand near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.text import PLAIN, Words, blocks, plain_words, word_hashes

SLACK = 12  # words by which a key phrase may be off its place
MIN_VOTES = 2


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    phrases: tuple[str, ...]  # all must stand near the candidate


#: Short notices and opening passages of common licences.
TEMPLATES = (
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ("free software", "gnu general public license"),
    ),
    Template("lgpl", "licensed under the GNU Lesser General Public License", ("lesser general public license",)),
    Template("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", ("permission to use copy modify",)),
    Template("cc-by", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template("cc0", "released into the public domain under CC0 1.0 Universal", ("cc0 1 0",)),
    Template("reserved", "All rights reserved", ("all rights reserved",)),
)

#: Phrases that name a licence wherever they stand.
NAMES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))


def _hashed(text: str) -> np.ndarray:
    words = bytes(PLAIN[np.frombuffer(text.encode(), np.uint8)]).decode().split(" ")
    return word_hashes(pa.array([w for w in words if w], pa.string()))


class _Text:
    """Word hashes of a block of texts, with the places of phrases."""

    def __init__(self, words: Words) -> None:
        self.starts, self.row = words.starts, words.row
        self.hashes = word_hashes(words.vocabulary)[words.code]

    def places(self, phrase: np.ndarray) -> np.ndarray:
        """Where the phrase's words stand consecutively in one text."""
        n = len(self.hashes) - len(phrase) + 1
        at = np.flatnonzero(self.hashes[: max(0, n)] == phrase[0])
        for k in range(1, len(phrase)):
            at = at[self.hashes[at + k] == phrase[k]]
        return at[self.row[at] == self.row[at + len(phrase) - 1]]


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each licence word stands, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for block in blocks(batches, "text"):
            text = _Text(plain_words(block.column("text")))
            word = np.minimum(np.searchsorted(vocabulary, text.hashes), len(vocabulary) - 1)
            known = vocabulary[word] == text.hashes
            pair = np.unique(text.row[known] * len(vocabulary) + word[known])
            total[:-1] += np.bincount(pair % len(vocabulary), minlength=len(vocabulary))
            total[-1] += block.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary) + 1, np.int64)
    out[found["word"].to_numpy()] = found["n"].to_numpy()
    return out[:-1], int(out[-1])


def _place(words: np.ndarray, phrase: np.ndarray) -> int:
    """Where a template has its key phrase."""
    for k in range(len(words) - len(phrase) + 1):
        if np.array_equal(words[k : k + len(phrase)], phrase):
            return k
    raise ValueError("a template must contain its key phrases")


def _share(text: _Text, row: np.ndarray, shift: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Share of the template's words that stand at their place after each shift."""
    at = shift[:, None] + np.arange(len(template))
    inside = (at >= text.starts[row][:, None]) & (at < text.starts[row + 1][:, None])
    same = text.hashes[np.clip(at, 0, len(text.hashes) - 1)] == template
    return (same & inside).mean(axis=1)


def _candidates(text: _Text, postings: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Template, beginning (a word of the block) and votes where rare words agree."""
    begin = np.searchsorted(postings["word"], text.hashes, "left")
    times = np.searchsorted(postings["word"], text.hashes, "right") - begin
    at = np.flatnonzero(times)
    times = times[at]
    entry = np.repeat(begin[at], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    shift = np.repeat(at, times) - postings["position"][entry]
    # A template cut off at the start of a text may begin before it, so shifts can be negative.
    key = np.stack([np.repeat(text.row[at], times), shift, postings["template"][entry]])
    key, votes = np.unique(key, axis=1, return_counts=True)
    return *key, votes


def _verified(text: _Text, phrases: list[list[tuple[int, np.ndarray]]], found: tuple[np.ndarray, ...], needed: np.ndarray) -> np.ndarray:
    row, shift, template, votes = found
    good = votes >= needed[template]
    for t, wanted in enumerate(phrases):
        for offset, phrase in wanted:
            mine = np.flatnonzero(good & (template == t))
            if not len(mine):
                break
            places = text.places(phrase)
            near = np.searchsorted(places, np.maximum(shift[mine] + offset - SLACK, text.starts[row[mine]]))
            there = near < len(places)
            hit = places[np.minimum(near, max(0, len(places) - 1))] if len(places) else np.full(len(mine), -1)
            there &= (hit <= shift[mine] + offset + SLACK) & (hit < text.starts[row[mine] + 1])
            good[mine[~there]] = False
    return good


def _lists(row: np.ndarray, columns: dict[str, pa.Array], texts: int) -> pa.Array:
    """Gather rows into one list of structs per text."""
    order = pa.array(np.argsort(row, kind="stable"))
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=texts))])
    fields = pa.StructArray.from_arrays([x.take(order) for x in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)


def scan_licenses(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: tuple[Template, ...] = TEMPLATES,
    names: tuple[tuple[str, str], ...] = NAMES,
) -> DataFrame:
    """Licence names and notices in every whole text.

    Returns one row per input row: ``key``, n_words, ``names`` (label and first word of each
    place where a licence is named, in order) and ``notices`` (label, first word and score of
    each notice; the score is the share of the template's words that stand at their place).
    Null and empty texts have neither. Other columns are not read. How rare a word is comes
    from all documents; a word in more of them than the median licence word isn't looked up.
    """
    docs = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    texts = [_hashed(t.text) for t in templates]
    vocabulary = np.unique(np.concatenate(texts))
    in_docs, total = _document_counts(docs, vocabulary)
    idf = np.log((total + 1) / (in_docs + 1))
    every = [
        (word, t, position, idf[np.searchsorted(vocabulary, word)])
        for t, words in enumerate(texts)
        for position, word in enumerate(words)
    ]
    # A template keeps its rarest half at least, so that each can be found.
    floor = [min(float(np.median(idf)), float(np.median(idf[np.searchsorted(vocabulary, words)]))) for words in texts]
    rare = sorted(x[:3] for x in every if x[3] >= floor[x[1]])
    postings = {
        "word": np.array([x[0] for x in rare], np.uint64),
        "template": np.array([x[1] for x in rare], np.int64),
        "position": np.array([x[2] for x in rare], np.int64),
    }
    needed = np.minimum(MIN_VOTES, np.bincount(postings["template"], minlength=len(texts)))
    phrases = [[(_place(words, _hashed(p)), _hashed(p)) for p in t.phrases] for t, words in zip(templates, texts)]
    named = [(_hashed(phrase), label) for phrase, label in names]
    labels = np.array([t.label for t in templates], dtype=object)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = plain_words(block.column("text"))
            text = _Text(words)
            places = [text.places(phrase) for phrase, _ in named]
            at = np.concatenate(places)
            order = np.argsort(at, kind="stable")
            label = np.repeat(np.array([x for _, x in named], dtype=object), list(map(len, places)))[order]
            at = at[order]
            row = text.row[at]
            name_lists = _lists(row, {"label": pa.array(label, pa.string()), "first_word": pa.array(at - text.starts[row])}, block.num_rows)

            found = _candidates(text, postings)
            row, shift, template, _ = (x[_verified(text, phrases, found, needed)] for x in found)
            score = np.zeros(len(row))
            for t in np.unique(template):
                mine = template == t
                score[mine] = _share(text, row[mine], shift[mine], texts[t])
            begin = np.maximum(shift - text.starts[row], 0)
            fields = {"label": pa.array(labels[template], pa.string()), "first_word": pa.array(begin), "score": pa.array(score)}
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(words.counts, pa.int64()), name_lists, _lists(row, fields, block.num_rows)],
                ["key", "n_words", "names", "notices"],
            )

    found = docs.mapInArrow(
        scan,
        f"key {docs.schema['key'].dataType.simpleString()}, n_words long, names array<struct<label string, first_word long>>, "
        "notices array<struct<label string, first_word long, score double>>",
    )
    return found.withColumnRenamed("key", key)
