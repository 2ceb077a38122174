"""Exact training counts of words and of the words that follow one or two others.

Every block of texts asks for the counts of its own sequences. They are dealt by hash into
buckets whose number grows with the corpus, added up there, and sent back to the blocks. So no
task holds more than one bucket, and sequences are told apart by 56 bits of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.text import mix

BUCKET_BYTES = 16 << 20  # of text
LEAST_BUCKETS = 32


def buckets_for(text_bytes: int) -> int:
    """How many buckets a corpus needs, a power of two."""
    return max(LEAST_BUCKETS, 1 << (text_bytes // BUCKET_BYTES).bit_length())


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers: their first bytes, then their second bytes, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _array(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return unpacked(table.column(name)[0].as_py(), kind)


class Sequences:
    """The sequences of a block: ``asked`` holds hashes, ``places`` where each word finds its own.

    The rows of ``places`` are the word, the word in its group, the word after the one before it
    and the word after the two before it. A text begins after an end; its first word has no
    sequence of three.
    """

    def __init__(self, coded: pa.Table | pa.RecordBatch) -> None:
        word, which = _array(coded, "hash", np.uint64), _array(coded, "which", np.int32)
        self.sizes = _array(coded, "sizes", np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.learn = np.repeat(np.array(coded.column("learn")[0].as_py(), bool), self.sizes)
        # Groups count from 1 here: the end of a text hashes to mix(0), which group 0 would cancel out.
        grouped = mix(word ^ mix(_array(coded, "group", np.int64).astype(np.uint64) + np.uint64(1)))
        here = word[which]
        two = mix(mix(np.roll(here, 1)) + here)
        if len(here):
            two[self.begin] = mix(mix(here[self.begin + self.sizes - 1]) + here[self.begin])
        three = mix(np.roll(two, 1) + mix(here))
        three[self.begin] = 0
        pairs, triples = (pa.array(x).dictionary_encode() for x in (two, three))
        parts = [word, grouped, pairs.dictionary.to_numpy(), triples.dictionary.to_numpy()]
        shift = np.cumsum([0, *map(len, parts)])
        self.asked = np.concatenate(parts)
        codes = [which, which, pairs.indices.to_numpy(), triples.indices.to_numpy()]
        self.places = [code.astype(np.int64) + shift[k] for k, code in enumerate(codes)]

    def order(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the asked sequences by hash, and the size of every bucket."""
        bucket = (self.asked >> np.uint64(65 - buckets.bit_length())).astype(np.int64)
        return np.argsort(self.asked), np.bincount(bucket, minlength=buckets)


def _pieces(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of an array as packed values."""
    return pa.array([packed(x) for x in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())


def count_sequences(coded: DataFrame, buckets: int) -> DataFrame:
    """(block, bucket, counts): training counts of what each block asks for, in its order."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                found = Sequences(row)
                times = sum(np.bincount(place[found.learn], minlength=len(found.asked)) for place in found.places)
                order, sizes = found.order(buckets)
                some, asked = np.flatnonzero(sizes), found.asked[order] >> np.uint64(8)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(some), row.column("block")[0].as_py())),
                        pa.array(some),
                        pa.array([packed(np.diff(x, prepend=np.uint64(0))) for x in np.split(asked, np.cumsum(sizes[some])[:-1])], pa.binary()),
                        _pieces(times[order].astype(np.uint32), sizes[some]),
                    ],
                    ["block", "bucket", "asked", "times"],
                )

    def add(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(x.as_py(), np.uint64)) for x in table.column("asked")]
        times = np.concatenate([unpacked(x.as_py(), np.uint32) for x in table.column("times")])
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(which, times)[which].astype(np.int64)
        sizes = [len(x) for x in asked]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "counts": _pieces(total, sizes)})

    asked = coded.select("block", "learn", "which", "hash", "group", "sizes").mapInArrow(ask, "block long, bucket long, asked binary, times binary")
    return asked.groupBy("bucket").applyInArrow(add, "block long, bucket long, counts binary")


def counts_of(found: Sequences, counted: pa.Table, buckets: int) -> np.ndarray:
    """Four rows of training counts, one for each row of ``places``."""
    order, _ = found.order(buckets)
    rows = counted.sort_by("bucket").column("counts")
    counts = np.zeros(len(found.asked), np.int64)
    counts[order] = np.concatenate([unpacked(x.as_py(), np.int64) for x in rows])
    out = np.stack([counts[place] for place in found.places])
    out[3, found.begin] = 0
    return out


def text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
