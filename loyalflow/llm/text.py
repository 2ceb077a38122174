"""Whole-column text helpers for tasks that read Arrow batches.

Texts are split with Arrow's own kernels, and each distinct word is handled once per block:
``Words`` holds the words of many texts as codes into their shared vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
#: Rows of a block are numbered in 16 bits where they are sorted together with hashes.
BLOCK_ROWS = 65_535


@dataclass
class Words:
    """The words of a block of texts, in order."""

    starts: np.ndarray  # texts + 1 offsets into code
    code: np.ndarray  # place of each word in vocabulary
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece total at most ``limit`` bytes (or are one text).

    At the end Arrow gives back the memory it freed, since idle Python workers would keep it.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin, before = 0, 0
        while begin < batch.num_rows:
            end = min(begin + BLOCK_ROWS, max(begin + 1, int(np.searchsorted(size, before + limit, side="right"))))
            yield batch.slice(begin, end - begin)
            begin, before = end, int(size[end - 1])
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space (space and tab to carriage return); null has none."""
    lists = pc.ascii_split_whitespace(texts)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    starts = kept[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
    coded = flat.filter(full).dictionary_encode()
    return Words(starts, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)


def translate(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Replace every byte of the texts by its entry in ``table`` (ASCII bytes only may change)."""
    validity, offsets, data = texts.buffers()
    if data is None:
        return texts
    changed = table[np.frombuffer(data, np.uint8)]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(changed), validity, texts.null_count, texts.offset)


def _letters_and_digits() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    for byte in range(128):
        if not chr(table[byte]).isalnum():
            table[byte] = ord(" ")
    return table


#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces.
PLAIN = _letters_and_digits()


def plain_words(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return split_words(translate(texts, PLAIN))


def gather(parts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Concatenate the chosen parts of a flat array of parts with these sizes."""
    begins, used = np.cumsum(sizes) - sizes, sizes[chosen]
    within = np.arange(used.sum()) - np.repeat(np.cumsum(used) - used, used)
    return parts[np.repeat(begins[chosen], used) + within]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive values (uint64)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out ^ values[k : k + n])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def span_hashes(letters: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a byte array (uint64), wherever it stands.

    It is a polynomial in the bytes, so prefix sums give all spans at once.
    """
    values = mix(letters.astype(np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * np.cumprod(np.full(len(values), BASE)))])
    back = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(values), BASE_INVERSE))])
    return mix((sums[end] - sums[begin]) * back[begin])


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string (uint64), the same in every task."""
    letters, ends = letters_of(words)
    return span_hashes(letters, ends[:-1], ends[1:])


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, with the offsets of the strings."""
    _, offsets, data = words.buffers()
    if data is None or not len(words):
        return np.empty(0, np.uint8), np.zeros(len(words) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]
