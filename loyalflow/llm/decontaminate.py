"""Find benchmark passages inside documents by a prefix-filtered join on word windows.

A benchmark item is cut into windows of consecutive words. To hold a window, a document must
hold its rarest word: the window's necessary prefix when words are ordered by rarity.

1. One pass counts how often each benchmark word occurs in the documents.
2. Each document window is keyed by its own rarest word. It is dropped where it is read unless
   some item window has that word at the same position. A word that no item has counts as the
   rarest, so it drops every window around it.
3. The windows left meet the item windows in an equi-join on length, key and a 128-bit digest
   of all their words, which confirms exact containment.

What tasks need to know in advance are tables of a fixed number of slots, whatever the sizes
of the benchmark and the corpus. Words or windows that share a slot only cost more candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored
from loyalflow.llm.text import Words, blocks, mix, plain_words, window_hashes, word_hashes

WINDOW = 10
WORD_SLOTS = 1 << 20
DIGEST_SLOTS = 1 << 26
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
DIGESTS = "width long, rarest long, digest long, digest2 long"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _source(table: DataFrame, key: str, text: str) -> DataFrame:
    return table.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))


def _count_words(wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences of words, one row per slot and task; only ``wanted`` slots if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS, np.int64)
        for block in blocks(batches, "text"):
            words = plain_words(block.column("text"))
            np.add.at(total, _slots(word_hashes(words.vocabulary)), np.bincount(words.code, minlength=len(words.vocabulary)))
        if wanted is not None:
            total[~wanted] = 0
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    return count


def _counts(texts: DataFrame, wanted: np.ndarray | None = None) -> np.ndarray:
    """Occurrences by slot in all texts: at most WORD_SLOTS rows reach the driver."""
    found = texts.select("text").mapInArrow(_count_words(wanted), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table, out = found.toArrow(), np.zeros(WORD_SLOTS, np.int64)
    out[table["slot"].to_numpy()] = table["n"].to_numpy()
    return out


class _Windows:
    """Keys and digests of the windows of some words, rarest word first."""

    def __init__(self, words: Words, rarity: np.ndarray, width: int) -> None:
        self.words, self.width = words, width
        self.hashes = word_hashes(words.vocabulary)
        n = max(0, len(words.code) - width + 1)
        row = words.row
        order = (rarity[_slots(self.hashes)].astype(np.uint64) << np.uint64(32) | self.hashes >> np.uint64(32))[words.code]
        rarest, place = order[:n].copy(), np.zeros(n, np.uint8)
        for k in range(1, width if n else 1):
            place[order[k : k + n] < rarest] = k
            np.minimum(rarest, order[k : k + n], out=rarest)
        self.first = np.flatnonzero(row[:n] == row[width - 1 : width - 1 + n])
        self.rarest, self.place = rarest[self.first], place[self.first]

    def keep(self, at: np.ndarray) -> None:
        self.first, self.rarest, self.place = self.first[at], self.rarest[at], self.place[at]

    def slot(self) -> np.ndarray:
        """Slot of each window's rarest word."""
        return (self.rarest >> np.uint64(12) & np.uint64(WORD_SLOTS - 1)).astype(np.int64)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        inside = self.hashes[self.words.code[self.first[:, None] + np.arange(self.width)]].reshape(-1)
        step = slice(None, None, self.width)
        return window_hashes(inside, self.width)[step], window_hashes(mix(~inside), self.width)[step]


def _item_windows(items: DataFrame, rarity: np.ndarray, window: int) -> DataFrame:
    """The distinct windows of the items, each with the position of its key and its items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = plain_words(block.column("text"))
            for width in range(1, window + 1):
                cut = _Windows(words, rarity, width)
                if width < window:
                    cut.keep(words.counts[words.row[cut.first]] == width)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("key").take(pa.array(words.row[cut.first])),
                        pa.array(cut.place, pa.int64()),
                        pa.array(np.full(len(cut.first), width)),
                        *map(_signed, (cut.rarest, *cut.digests())),
                    ],
                    ["item", "place", "width", "rarest", "digest", "digest2"],
                )

    kind = items.schema["key"].dataType.simpleString()
    return (
        items.mapInArrow(cut, f"item {kind}, place long, {DIGESTS}")
        .groupBy("width", "rarest", "digest", "digest2", "place")
        .agg(F.collect_set("item").alias("items"))
    )


def _openings(windows: DataFrame) -> np.ndarray:
    """By slot of a word: bit k is set if it is the rarest of an item window at position k."""
    slot = F.shiftrightunsigned("rarest", 12).bitwiseAND(F.lit(WORD_SLOTS - 1))
    bit = F.expr("shiftleft(1L, cast(place as int))")
    found = windows.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(WORD_SLOTS, np.int64)
    out[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return out


def _digest_bits(windows: DataFrame) -> np.ndarray:
    """A bitmap of the item windows' digests (at most DIGEST_SLOTS bits reach the driver)."""
    slot = F.col("digest").bitwiseAND(F.lit(DIGEST_SLOTS - 1)) + 1
    found = windows.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    out = np.zeros(DIGEST_SLOTS // 8, np.uint8)
    for bucket, bits in found.toLocalIterator():
        begin = (bucket - 1) * BITMAP // 8
        out[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _covered(spans: Column) -> Column:
    """Words inside at least one of the spans, which are sorted by their first word."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["first"]))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """What each document holds of the benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. An
    item shorter than ``window`` words is one window; null and empty texts have none.

    Returns one row per row of ``documents``, repeated rows included: ``key``, n_words, n_hit
    (words inside some item window), spans (first word and end of each window found, in
    order) and items (the distinct ids of their items). Without a hit the arrays are empty.
    Other columns are not read.
    """
    items, docs = _source(benchmark, item, item_text), _source(documents, key, text)
    held = _counts(items) > 0
    rarity = np.where(held, np.minimum(_counts(docs, held) + 1, 0xFFFFFFFF), 0).astype(np.uint32)
    windows = stored(_item_windows(items, rarity, window), "item_windows")
    opens, bits = _openings(windows), _digest_bits(windows)
    widths = sorted(row.width for row in windows.select("width").distinct().collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId() << 40, 0
        place = pa.struct([("first", pa.int64()), *((part.split()[0], pa.int64()) for part in DIGESTS.split(", "))])
        for block in blocks(batches, "text"):
            words = plain_words(block.column("text"))
            rows, fields = [], []
            for width in widths:
                cut = _Windows(words, rarity, width)
                cut.keep(opens[cut.slot()] >> cut.place & 1 > 0)
                digest, digest2 = cut.digests()
                slot = (digest & np.uint64(DIGEST_SLOTS - 1)).astype(np.int64)
                known = bits[slot >> 3] >> (slot & 7) & 1 > 0
                row = words.row[cut.first[known]]
                rows.append(row)
                fields.append([cut.first[known] - words.starts[row], np.full(len(row), width), *(x[known].view(np.int64) for x in (cut.rarest, digest, digest2))])
            row = np.concatenate([np.empty(0, np.int64), *rows])
            order = np.argsort(row, kind="stable")
            columns = [pa.array(np.concatenate(x)[order]) for x in zip(*fields)] or [pa.array([], pa.int64())] * len(place)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=block.num_rows))])
            places = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(place)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(task + before + np.arange(block.num_rows)), block.column("key"), pa.array(words.counts, pa.int64()), places],
                ["row", "key", "n_words", "places"],
            )
            before += block.num_rows

    kind = docs.schema["key"].dataType.simpleString()
    searched = stored(
        docs.mapInArrow(search, f"row long, key {kind}, n_words long, places array<struct<first long, {DIGESTS}>>"), "searched"
    )
    hits = (
        searched.select("row", F.inline("places"))
        .join(windows, ["width", "rarest", "digest", "digest2"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct("first", (F.col("first") + F.col("width")).alias("end")))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    none = {name: F.array().cast(hits.schema[name].dataType) for name in ("spans", "items")}
    return searched.join(hits, "row", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, empty).alias(name) for name, empty in none.items()),
    )
