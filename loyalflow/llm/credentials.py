"""Find credentials in texts by known patterns and by inferred formats.

Three patterns find credentials that name themselves. Their values are the labelled examples
from which one probabilistic automaton per pattern is inferred, and ordinary long words give
another. Every other long word of a text is then scored: it is reported if a credential format
explains it much better than the format of ordinary words does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.automata import Automaton
from loyalflow.llm.storage import stored
from loyalflow.llm.text import blocks

LETTERS = r"[A-Za-z0-9+/_.=-]"
#: Pattern, the group that holds the value, and the least length of the value.
PATTERNS = {
    "assign": (re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({LETTERS}+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Only whole runs can be long enough, so shorter ones needn't be matched first.
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
INFERRED = "format"
CANDIDATE = re.compile(rf"(?<!{LETTERS}){LETTERS}{{16,}}")
EXAMPLES = 1000  # labelled values, and ordinary words, that each automaton is inferred from
MIN_BITS = 20.0  # by how much a credential format must explain a word better

SPAN = "kind string, first long, end long, bits double"


def _known(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of what the patterns find."""
    return [
        (match.start(), match.end(), kind, match[group])
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def _others(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Long words that no known credential overlaps."""
    taken = sorted(known)
    k, reach = 0, 0
    for match in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < match.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= match.start():
            yield match


def _examples(docs: DataFrame) -> dict[str, list[str]]:
    """At most EXAMPLES distinct values of each kind, those of the least hash in all documents."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, dict[str, str]] = {kind: {} for kind in (*PATTERNS, "")}

        def cut() -> None:
            for kind, values in least.items():
                least[kind] = dict(sorted(values.items(), key=lambda x: x[1])[:EXAMPLES])

        for block in blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                known = _known(text or "")
                values = [(kind, value) for _, _, kind, value in known] + [("", match[0]) for match in _others(text or "", known)]
                for kind, value in values:
                    if value not in least[kind]:
                        least[kind][value] = hashlib.md5(value.encode()).hexdigest()
            cut()
        rows = [(kind, value, order) for kind, values in least.items() for value, order in values.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*rows)] or [pa.array([], pa.string())] * 3, ["kind", "value", "order"])

    found = stored(docs.select("text").mapInArrow(collect, "kind string, value string, order string"), "credential_examples")
    return {
        kind: [row.value for row in found.where(F.col("kind") == kind).distinct().orderBy("order").limit(EXAMPLES).collect()]
        for kind in (*PATTERNS, "")
    }


def find_credentials(documents: DataFrame, key: str = "doc_id", text: str = "text", min_bits: float = MIN_BITS) -> DataFrame:
    """Places of credentials in every whole text.

    Returns one row per input row: ``key`` and ``spans``, a list of kind (assign, access, hex, or
    format for what only its inferred format gives away), first and end in code points, and the
    bits by which the format fits better than ordinary words (null for the patterns), ordered by
    first, then kind. Spans of different patterns may overlap. Null and empty texts have none,
    and without labelled examples only the patterns count. Other columns are not read.
    """
    docs = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    examples = _examples(docs)
    ordinary = Automaton(examples.pop(""))
    formats = [Automaton(values) for values in examples.values() if values]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {kind: k for k, kind in enumerate((*PATTERNS, INFERRED))}
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())]))
        for block in blocks(batches, "text"):
            scores: dict[str, float] = {}
            rows = []
            for text in block.column("text").to_pylist():
                known = _known(text or "")
                spans = [(first, end, kind, None) for first, end, kind, _ in known]
                for match in _others(text or "", known) if formats else ():
                    word = match[0]
                    if word not in scores:
                        scores[word] = max(x.bits(word) for x in formats) - ordinary.bits(word)
                    if scores[word] >= min_bits:
                        spans.append((match.start(), match.end(), INFERRED, scores[word]))
                spans.sort(key=lambda x: (x[0], order[x[2]]))
                rows.append([{"kind": kind, "first": first, "end": end, "bits": bits} for first, end, kind, bits in spans])
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(rows, kinds)], ["key", "spans"])

    found = docs.mapInArrow(find, f"key {docs.schema['key'].dataType.simpleString()}, spans array<struct<{SPAN}>>")
    return found.withColumnRenamed("key", key)
