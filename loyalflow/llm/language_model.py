"""Score texts with a language model learned from the rest of the corpus.

Each word is predicted from the one and two words before it, from how usual it is in texts of
its kind and in all texts, and by spelling it with the bit predictor of ``mixing``. The kind of a
text (its language, above all) is the frequent word it holds most often; a text pays for naming
it. The predictions are mixed with weights chosen by how often the words before were seen. While
a text is scored in order, what predicted its words well gains weight.

Steps: find the frequent words; count words by group in all training texts; learn to spell them;
look up the exact counts of all word sequences; fit the first weights to all words of the
training texts; score every text. A plain word-frequency score is given for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalflow.llm.mixing import CONTEXTS, SLOTS, Letters, Mixer, count_bits
from loyalflow.llm.sequences import Sequences, buckets_for, count_sequences, counts_of, packed, text_bytes, unpacked
from loyalflow.llm.storage import stored
from loyalflow.llm.text import Words, blocks, split_words, word_hashes

GROUPS = 64  # one of them for texts without a frequent word
SMOOTHING = 0.1
CHUNK = 1 << 17  # slots in a piece of a count table
ROWS_PER_COUNTER = 4_000_000
LETTERS = 1 << 21  # letters that a task merges at a time
SPELLING_ROUNDS = 4
STEP = 1 << 15  # words between changes of the weights
LEVELS = 12  # of how often the words before were seen
PATIENCE = 20  # words until a text's own record counts as much as the learned weights
CODED = ["block", "key", "learn", "which", "hash", "group", "sizes", "bits", "letters"]


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _frequent_words(training: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, of those that make up a thousandth of a task's words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[int, int] = {}
        total = 0
        for block in blocks(batches, "text"):
            words = _words(block.column("text"))
            n = np.bincount(words.code, minlength=len(words.vocabulary))
            total += len(words.code)
            often = np.flatnonzero(n * 2000 > len(words.code))
            for word, k in zip(word_hashes(words.vocabulary)[often].view(np.int64).tolist(), n[often].tolist()):
                times[word] = times.get(word, 0) + k
        found = [(word, n) for word, n in times.items() if n * 1000 > total]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["hash", "n"])

    found = training.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "hash").limit(GROUPS - 1).collect()
    return np.sort(np.array([row["hash"] for row in rows], np.int64).view(np.uint64))


def _groups(words: Words, hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each text's group: 1 + the frequent word it holds most often, or 0."""
    texts = len(words.counts)
    if not len(frequent):
        return np.zeros(texts, np.int64)
    place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    known = (frequent[place] == hashes)[words.code]
    cell = words.row[known] * len(frequent) + place[words.code[known]]
    times = np.bincount(cell, minlength=texts * len(frequent)).reshape(texts, -1)
    return np.where(times.any(1), times.argmax(1) + 1, 0)


def _grouped_words(words: Words, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (word, group) pairs of a block and which of them each word is.

    Every text ends with an empty word, the last entries of the result.
    """
    size = len(words.vocabulary) + 1
    pairs = np.concatenate([np.repeat(group * size, words.counts) + words.code, group * size + size - 1])
    coded = pa.array(pairs).dictionary_encode()
    pair, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)])
    return vocabulary.take(pa.array(pair % size)), pair // size, which, np.bincount(which, minlength=len(pair))


def _count_words(training: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(group, word, n) over all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = _words(block.column("text"))
            spelled, group, _, times = _grouped_words(words, _groups(words, word_hashes(words.vocabulary), frequent))
            columns = [pa.array(group), spelled, pa.array(word_hashes(spelled).view(np.int64)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["group", "word", "hash", "n"])

    found = training.select("text").mapInArrow(count, "group long, word string, hash long, n long")
    return stored(found.groupBy("group", "word").agg(F.first("hash").alias("hash"), F.sum("n").alias("n")), "word_counts")


def _count_letters(words: DataFrame) -> DataFrame:
    """(letter, n): how often each letter follows others in all counted words, by their group."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        letters = pa.array(np.concatenate([part[0] for part in parts])).dictionary_encode()
        times = np.bincount(letters.indices.to_numpy(), np.concatenate([part[1] for part in parts]), len(letters.dictionary))
        return pa.RecordBatch.from_arrays([letters.dictionary, pa.array(times.astype(np.int64))], ["letter", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            key = Letters.of(batch.column("word"), batch.column("group").to_numpy()).key
            letters = pc.binary_length(batch.column("word")).to_numpy() + 1
            parts.append((key, np.repeat(batch.column("n").to_numpy(), letters)))
            size += len(key)
            if size > LETTERS:
                yield merged(parts)
                parts, size = [], 0
        if parts:
            yield merged(parts)

    found = words.select("word", "group", "n").mapInArrow(spell, "letter long, n long")
    return stored(found.groupBy("letter").agg(F.sum("n").alias("n")), "letter_counts")


def _context_counts(letters: DataFrame) -> np.ndarray:
    """What followed each context slot in all counted words: CONTEXTS x SLOTS x 2."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, SLOTS, 2), np.float32)
        for batch in batches:
            count_bits(batch.column("letter").to_numpy(), batch.column("n").to_numpy(), total)
        for k, piece in enumerate(total.reshape(-1, CHUNK * 2)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([piece.tobytes()], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.float32)
        for chunk, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([counts.tobytes()], pa.binary())], ["chunk", "counts"])

    tasks = max(1, -(-letters.count() // ROWS_PER_COUNTER))
    schema = "chunk long, counts binary"
    pieces = letters.coalesce(tasks).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    out = np.zeros((CONTEXTS * SLOTS // CHUNK, CHUNK * 2), np.float32)
    for chunk, counts in pieces.toLocalIterator():
        out[chunk] = np.frombuffer(counts, np.float32)
    return out.reshape(CONTEXTS, SLOTS, 2)


def _numbered(values: np.ndarray) -> pa.Table:
    return pa.table({"place": np.arange(values.size), "value": values.ravel().astype(float)})


def _added(numbered: DataFrame, size: int) -> np.ndarray:
    """The sum of arrays that tasks returned as numbered values."""
    out = np.zeros(size)
    for place, value in numbered.groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out


def _learned(words: DataFrame) -> Mixer:
    """A mixer fitted to every letter of all counted words."""
    letters = _count_letters(words)
    counts = _context_counts(letters)
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(mixer.errors(shared.value, batch.column("letter").to_numpy(), batch.column("n").to_numpy()) for batch in batches)
        if np.ndim(total):
            yield from _numbered(total).to_batches()

    mixer, least, best = Mixer(), np.inf, None
    size = len(mixer.errors(counts, np.zeros(0, np.int64), np.zeros(0, np.int64)))
    for _ in range(SPELLING_ROUNDS):
        loss, better = mixer.adapt(_added(letters.mapInArrow(errors, "place long, value double"), size))
        if loss < least:
            least, best = loss, (mixer.weights, mixer.seen)
            mixer.weights = better
        else:
            mixer.weights = (mixer.weights + best[0]) / 2
    mixer.weights, mixer.seen = best
    shared.destroy()
    mixer.keep_tables(counts)
    return mixer


def _code(docs: DataFrame, frequent: np.ndarray, mixer: Mixer) -> DataFrame:
    """One row for each block of texts: its words in order, with the bits that spelling each costs."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for block in blocks(batches, "text"):
            texts = _words(block.column("text"))
            spelled, group, which, _ = _grouped_words(texts, _groups(texts, word_hashes(texts.vocabulary), frequent))
            which = np.insert(which[: len(texts.code)], texts.starts[1:], which[len(texts.code) :])
            letters = pc.binary_length(spelled).to_numpy().astype(np.int64) + 1
            columns = [which.astype(np.int32), word_hashes(spelled), group.astype(np.int64), texts.counts + 1, mixer.bits(spelled, group).astype(np.float32), letters]
            whole = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(name)) for name in ("key", "learn")]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *whole, *(pa.array([packed(x)], pa.binary()) for x in columns)], CODED)
            number += 1

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"block long, key array<{kind}>, learn array<boolean>, " + ", ".join(f"`{name}` binary" for name in CODED[3:])
    return stored(docs.mapInArrow(code, schema), "coded_texts")


def _of_words(coded: pa.Table, name: str, kind: type) -> np.ndarray:
    """A value of the distinct words, for every word in order."""
    return unpacked(coded.column(name)[0].as_py(), kind)[unpacked(coded.column("which")[0].as_py(), np.int32)]


def _predictions(found: Sequences, counts: np.ndarray, coded: pa.Table, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: chances by the four counts, which of them are known, and the gate.

    A word of a training text is predicted as if it didn't stand there.
    """
    group = _of_words(coded, "group", np.int64)
    before = np.roll(counts, 1, axis=1)
    before[0, found.begin] = counts[0, found.begin + found.sizes - 1]
    before[2, found.begin] = 0
    seen = np.maximum(np.stack([np.full(len(group), totals.sum()), totals[group], before[0], before[2]]) - found.learn, 0)
    chance = np.maximum(counts - found.learn, 0) / np.maximum(seen, 1)
    level = np.minimum(np.log2(seen[2:] + 1), LEVELS - 1).astype(np.int64)
    return chance, seen > 0, level[0] * LEVELS + level[1]


def _shares(weights: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Weights of the spelling and the known counts, which add up to 1."""
    weights = weights * np.concatenate([np.ones((1, known.shape[1])), known])
    return weights / weights.sum(0)


def _words_explained(chance: np.ndarray, known: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """How many words each prediction accounts for, by gate, under weights that fit the words.

    This is expectation maximisation in small steps: two passes over the words, of which the first
    only finds weights to begin the second with.
    """
    recent = np.ones((len(chance), LEVELS * LEVELS))
    for _ in range(2):
        total = np.zeros_like(recent)
        for begin in range(0, len(gate), STEP):
            at = slice(begin, begin + STEP)
            part = _shares((recent / recent.sum(0))[:, gate[at]], known[:, at]) * chance[:, at]
            part /= np.maximum(part.sum(0), 1e-300)
            now = np.stack([np.bincount(gate[at], x, LEVELS * LEVELS) for x in part])
            recent = 0.9 * recent + now + 1e-3
            total += now
    return total


def _bits(spelling: np.ndarray, chance: np.ndarray, known: np.ndarray, weights: np.ndarray, found: Sequences) -> np.ndarray:
    """Bits that each word costs, in order: what predicted a text well so far gains weight in it."""
    share = _shares(weights, known)
    part = share[1:] * chance
    part = np.concatenate([share[:1] * np.exp2(-spelling), part])
    part /= np.maximum(part.sum(0), 1e-300)
    for k in range(len(share)):
        won, due = (np.cumsum(x) - x for x in (part[k], share[k]))
        won, due = (x - np.repeat(x[found.begin], found.sizes) for x in (won, due))
        share[k] *= (np.maximum(won, 0) + PATIENCE) / (np.maximum(due, 0) + PATIENCE)
    share /= share.sum(0)
    with np.errstate(divide="ignore"):
        return -np.logaddexp2(np.log2(share[0]) - spelling, np.log2((share[1:] * chance).sum(0)))


def score_texts(documents: DataFrame, learn: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts to learn from.

    ``learn`` names a boolean column: true where a text belongs to the training texts (null
    counts as false). Tokens are words between ASCII white space, A-Z in lower case, and an end.
    Null and empty texts are an end alone. Returns one row per input row: ``key``, ``learn``,
    n_tokens, n_known (tokens that some training text has), train_tokens, base_score (by smoothed
    token frequency), score (by the mixed model, which leaves out the
    word it predicts from the training counts) and bits_per_byte (of the lower-cased words, each
    followed by one space or the end). Without training texts every bit costs about one bit.
    """
    docs = documents.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("string").alias("text"))
    training = docs.where("learn")
    frequent = _frequent_words(training)
    words = _count_words(training, frequent)
    distinct = words.select("hash").distinct().count()
    totals = np.zeros(GROUPS, np.int64)
    for group, n in words.groupBy("group").agg(F.sum("n")).collect():
        totals[group] = n
    tokens = int(totals.sum())
    scale = tokens + SMOOTHING * (distinct + 1)
    coded = _code(docs, frequent, _learned(words))
    buckets = buckets_for(text_bytes(docs))
    counted = stored(count_sequences(coded, buckets), "sequence_counts")

    def explain(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences(texts)
        chance, known, gate = _predictions(found, counts_of(found, answers, buckets), texts, totals)
        chance = np.concatenate([np.exp2(-_of_words(texts, "bits", np.float32)[None].astype(np.float64)), chance])
        return _numbered(_words_explained(chance[:, found.learn], known[:, found.learn], gate[found.learn]))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences(texts)
        counts = counts_of(found, answers, buckets)
        chance, known, gate = _predictions(found, counts, texts, totals)
        bits = _bits(_of_words(texts, "bits", np.float32).astype(np.float64), chance, known, weights[:, gate], found)
        add = lambda values: np.add.reduceat(values, found.begin)
        bits = add(bits) + np.log2(GROUPS)
        columns = [
            texts.column("key").combine_chunks().flatten(),
            texts.column("learn").combine_chunks().flatten(),
            found.sizes,
            add((counts[0] > 0).astype(np.int64)),
            np.full(len(bits), tokens),
            add(np.log10((counts[0] + SMOOTHING) / scale)),
            -bits * np.log10(2),
            bits / add(_of_words(texts, "letters", np.int64)),
        ]
        return pa.table([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    both = coded.groupBy("block").cogroup(counted.groupBy("block"))
    weights = _added(both.applyInArrow(explain, "place long, value double"), 5 * LEVELS * LEVELS).reshape(5, -1)
    weights = weights + weights.sum(1, keepdims=True) / max(weights.sum(), 1) + 1e-3
    weights /= weights.sum(0)

    names = [key, learn, "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    kind = docs.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, `{learn}` boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return both.applyInArrow(score, schema)
