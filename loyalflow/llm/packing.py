"""Pack tokenised documents into training sequences of a fixed length.

Each packing task takes an equal share of the pieces in mixed order and fits them online into a
bounded number of open sequences. A bitset has a bit for every free length that some open
sequence has, so the best fit is the lowest bit at or above the piece's length. When too many
sequences are open, the fullest one closes. Pieces arrive in small groups, and the longest of a
group is placed first: short pieces then fill what long ones leave. Neither the open sequences nor
a group grow with the documents.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored
from loyalflow.llm.text import blocks, gather, split_words

CAPACITY = 4096
END = 1
OPEN_SEQUENCES = 1024
#: Groups of about twice as many pieces leave the fewest gaps.
PIECES_TOGETHER = 2000
PIECES_PER_TASK = 200_000


#: Words that need no regular expression to be split: letters, then a full stop or comma.
SIMPLE = r"^[a-zß-öø-ÿ]+[.,]?$"
KEPT_WORDS = 1 << 19
WORDS_TOGETHER = 1 << 14


class WordEncoder:
    """Token ids of distinct words.

    A definition that lower-cases text and splits it into runs of letters, digits and marks spends
    most of its time on that. Simple words then go to a copy of it without these steps.

    Merging letters into tokens takes longest, and texts share many words, so the ids of up to
    ``KEPT_WORDS`` words are kept for the next call.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full, self.simple = Tokenizer.from_str(definition), None
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        normalizers = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        if normalizers == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in steps] == ["Split", "ByteLevel"]:
            marks = {"type": "Punctuation", "behavior": "Isolated"}
            parts |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [marks, steps[1]]}}
            self.simple = Tokenizer.from_str(json.dumps(parts))

    def __call__(self, words: pa.Array) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        if self.simple is None:
            return self._ids(words.to_pylist())
        # Special tokens are told by their exact letters, so words that may hold one stay as they are.
        lower = pc.if_else(pc.match_substring(words, "<"), words, pc.ascii_lower(words)).dictionary_encode()
        ids = np.array([*self._ids(lower.dictionary.to_pylist()), None], object)
        return ids[lower.indices.to_numpy()].tolist()

    def _ids(self, words: list[str]) -> list[bytes]:
        new = pa.array([word for word in words if word not in self.known], pa.string())
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known = {}
            new = pa.array(words, pa.string())
        simple = pc.match_substring_regex(new, SIMPLE) if self.simple else pa.array(np.zeros(len(new), bool))
        for tokenizer, chosen in ((self.simple, new.filter(simple)), (self.full, new.filter(pc.invert(simple)))):
            for first in range(0, len(chosen), WORDS_TOGETHER):
                part = chosen.slice(first, WORDS_TOGETHER).to_pylist()
                found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self.known.update((word, array("I", x.ids).tobytes()) for word, x in zip(part, found))
        return [self.known[word] for word in words]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a definition, which a Python worker keeps for its next tasks."""
    return WordEncoder(definition)


class BestFit:
    """Online best-fit packing into at most ``limit`` open sequences of one capacity."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit k: some open sequence has room for k tokens
        self.open: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.sequences = 0

    def _take(self, room: int) -> int:
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.free ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.sequences
            self.sequences += 1
        if left := room - length:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - room

    def place_together(self, lengths: np.ndarray) -> np.ndarray:
        """Sequence and offset of each of some pieces, placed from the longest to the shortest."""
        placed = np.empty((len(lengths), 2), np.int64)
        order = np.argsort(-lengths, kind="stable")
        placed[order] = np.array([self.place(n) for n in lengths[order].tolist()], np.int64).reshape(-1, 2)
        return placed


def tokenise(documents: DataFrame, tokenizer_file: str, key: str, text: str, capacity: int, end: int, keep_ids: bool) -> DataFrame:
    """Cut each document's ids, closed by ``end``, into pieces of at most ``capacity``."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    docs = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        for block in blocks(batches, "text"):
            words = split_words(block.column("text"))
            found = encode(words.vocabulary)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            flat = np.frombuffer(b"".join(found), np.uint32)
            before = np.concatenate([[0], np.cumsum(sizes[words.code])])[words.starts]
            ids = np.insert(gather(flat, sizes, words.code), before[1:], end).astype("<u4")
            total = np.diff(before) + 1
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(total[row] - start, capacity)
            begin = (np.cumsum(total) - total)[row] + start
            columns = [
                block.column("key").take(pa.array(row)),
                pa.array(piece, pa.int32()),
                pa.array(start),
                pa.array(length),
                pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(begin, length)], pa.int64()),
            ]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.mapInArrow(cut, schema).withColumnRenamed("key", key)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end: int = END,
    open_sequences: int = OPEN_SEQUENCES,
    keep_ids: bool = False,
) -> DataFrame:
    """Where each piece of each document goes in the packed sequences.

    ``tokenizer_file`` is a definition for the tokenizers library whose tokens don't cross
    white space. Null and empty texts hold the ``end`` id alone. Only documents longer than
    ``capacity`` are cut. Returns per piece: ``key``, piece, start (ids of the document before
    it), length, ids_crc32, sequence_id and offset, and its ids if ``keep_ids``. Repeated rows
    are packed each; other columns are not read.
    """
    pieces = stored(tokenise(documents, tokenizer_file, key, text, capacity, end, keep_ids), "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, PIECES_TOGETHER):
                group = batch.slice(first, PIECES_TOGETHER)
                placed = packer.place_together(group.column("length").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [*group.columns, pa.array(task + placed[:, 0]), pa.array(placed[:, 1])], [*group.schema.names, "sequence_id", "offset"]
                )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    # A fixed order, so that a task that runs again packs alike.
    order = [F.xxhash64("ids_crc32", "piece"), key, "piece", "ids_crc32"]
    return pieces.repartition(tasks).sortWithinPartitions(*order).mapInArrow(pack, schema)
