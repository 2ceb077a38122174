"""Quality rules from how well a public subword vocabulary fits a text.

A vocabulary trained on real text splits ordinary prose into few, varied tokens. Broken or
foreign text needs more tokens per character and falls back to single bytes; repeated text
uses few distinct tokens. Each measure has an accepted band per script.

A script's bands are wide on purpose: they are meant to reject text that no reader would
call prose. Latin prose has 1.5 characters a token or more, encoded bytes 1.4 or less.
Languages with many accents, such as Vietnamese, have as few, but in short words. Encoded prose
has dozens of tokens a word. Up to a fifth of the tokens of Latin prose are marks without a letter
or digit, even in short texts; tables and mark-up have more. A short text can't hold many
different tokens, so it needs less entropy. The plain counts only reject texts of few words and
of repeated passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loyalflow.llm.text import Words, blocks, gather, split_words, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"


SHORT_ENTROPY = 0.7


@dataclass(frozen=True)
class Band:
    """Accepted measures of one script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float  # bits per token, or SHORT_ENTROPY of what so few tokens can have
    max_mark_share: float  # tokens without a letter or digit
    short_words: float = 0.0  # tokens per word up to which min_chars_per_token doesn't count
    max_tokens_per_word: float = float("inf")


#: Scripts by the first and last code point of their letters.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "cjk": ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)),
}
BANDS = {
    "latin": Band(1.4, 12.0, 0.25, 4.0, 0.2, short_words=3.5, max_tokens_per_word=12.0),
    "greek": Band(0.5, 12.0, 0.5, 3.5, 0.3),
    "cyrillic": Band(0.8, 12.0, 0.4, 3.8, 0.3),
    "cjk": Band(0.25, 4.0, 0.95, 3.5, 0.4),
    "other": Band(0.2, 12.0, 1.0, 3.0, 0.5),
}

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double, mark_share double"
)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside five-word windows that stand in it twice or more."""
    n, counts = len(words.code), np.zeros(len(words.starts) - 1, np.int64)
    if n < REPEAT_WINDOW:
        return counts
    row = words.row
    inside = row[: n - REPEAT_WINDOW + 1] == row[REPEAT_WINDOW - 1 :]
    at = np.flatnonzero(inside)
    hashes = window_hashes(words.code.astype(np.uint64), REPEAT_WINDOW)[at]
    order = np.lexsort((hashes, row[at]))
    same = (np.diff(hashes[order]) == 0) & (np.diff(row[at][order]) == 0)
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + REPEAT_WINDOW, -1)
    return _sums(np.cumsum(edges[:-1]) > 0, words.starts)


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    lines = lists.flatten().dictionary_encode()
    code = lines.indices.to_numpy().astype(np.int64)
    wordless = split_words(lines.dictionary).counts == 0
    key = row * max(1, len(lines.dictionary)) + code
    later = np.ones(len(key), bool)
    later[np.unique(key, return_index=True)[1]] = False
    return np.bincount(row[later & ~wordless[code]], minlength=len(texts))


def _scripts(words: Words) -> np.ndarray:
    """Name of the script that most letters of each text belong to."""
    points = np.frombuffer("".join(words.vocabulary.to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.concatenate([[0], np.cumsum(pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False), dtype=np.int64)])
    letters = [
        _sums(_sums(sum(((points >= a) & (points <= b)) for a, b in spans), ends)[words.code], words.starts)
        for spans in SCRIPTS.values()
    ]
    most = np.argmax(letters, axis=0)
    names = np.array([*SCRIPTS, "other"], dtype=object)
    return names[np.where(np.max(letters, axis=0) > 0, most, len(SCRIPTS))]


def _entropy(tokens: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """Bits per token that the token frequencies of each text hold."""
    key, count = np.unique(row.astype(np.int64) << 32 | tokens, return_counts=True)
    of = key >> 32
    total = np.bincount(row, minlength=texts).astype(float)
    share = count / total[of]
    return np.bincount(of, weights=-share * np.log2(share), minlength=texts)


def _measure(texts: pa.Array, vocabulary, is_byte: np.ndarray, is_mark: np.ndarray, bands: dict[str, Band]) -> list[pa.Array]:
    words = split_words(texts)
    n_words = words.counts
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    word_chars = _sums(lengths[words.code], words.starts)
    symbols = pc.utf8_length(pc.replace_substring_regex(words.vocabulary, f"[^{SYMBOLS}]", "")).to_numpy(zero_copy_only=False)
    repeated = _repeated_words(words)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)

    pieces = vocabulary.encode(words.vocabulary.to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter((x for ids in pieces for x in ids), np.int64, int(sizes.sum()))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bytes_in, marks_in = _sums(is_byte[flat], ends), _sums(is_mark[flat], ends)
    n_tokens = _sums(sizes[words.code], words.starts)
    entropy = _entropy(gather(flat, sizes, words.code), np.repeat(words.row, sizes[words.code]), len(texts))

    some = np.maximum(n_tokens, 1)
    chars_per_token = word_chars / some
    byte_share = _sums(bytes_in[words.code], words.starts) / some
    mark_share = _sums(marks_in[words.code], words.starts) / some
    scripts = _scripts(words)
    limit = {name: np.array([getattr(bands[s], name) for s in scripts]) for name in Band.__dataclass_fields__}
    fits = (
        ((chars_per_token >= limit["min_chars_per_token"]) | (n_tokens <= limit["short_words"] * n_words))
        & (n_tokens <= limit["max_tokens_per_word"] * np.maximum(n_words, 1))
        & (chars_per_token <= limit["max_chars_per_token"])
        & (byte_share <= limit["max_byte_share"])
        & (entropy >= np.minimum(limit["min_entropy"], SHORT_ENTROPY * np.log2(some)))
        & (mark_share <= limit["max_mark_share"])
    )
    n_symbols = _sums(symbols[words.code], words.starts)
    kept = ~failed & fits
    columns = [n_words, word_chars, n_symbols, _duplicate_lines(texts), repeated]
    return [
        *(pa.array(x, pa.int64()) for x in columns),
        pa.array(failed),
        pa.array(kept),
        pa.array(scripts, pa.string()),
        pa.array(n_tokens, pa.int64()),
        *(pa.array(x, pa.float64()) for x in (chars_per_token, byte_share, entropy, mark_share)),
    ]


def _measurer(vocabulary_file: str, bands: dict[str, Band] | None) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    """What a task calls to load the vocabulary, which gives a function that measures texts."""
    with open(vocabulary_file, "rb") as file:
        model = file.read()

    def load() -> Callable[[pa.Array], list[pa.Array]]:
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([vocabulary.is_byte(i) for i in range(vocabulary.vocab_size())])
        pieces = [vocabulary.id_to_piece(i).lstrip("\u2581") for i in range(vocabulary.vocab_size())]
        is_mark = np.array([bool(piece) and not any(map(str.isalnum, piece)) for piece in pieces]) & ~is_byte
        return lambda texts: _measure(texts, vocabulary, is_byte, is_mark, bands or BANDS)

    return load


COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def measure_fertility(
    documents: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text", bands: dict[str, Band] | None = None
) -> DataFrame:
    """Counts, vocabulary measures and the verdict ``kept`` for every document.

    ``vocabulary_file`` is a SentencePiece model with byte fallback; its bytes travel with the
    tasks. Returns ``key`` and the columns of ``SCHEMA``, one row per input row; other columns
    are not read. A null or empty text has no words, so it fails. A text is measured whole,
    whatever its length.
    """
    load = _measurer(vocabulary_file, bands)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = load()
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("key"), *measured(block.column("text"))], [key, *COLUMNS])

    source = documents.select(documents[key].alias("key"), documents[text].cast("string").alias("text"))
    return source.mapInArrow(measure, f"`{key}` {source.schema['key'].dataType.simpleString()}, {SCHEMA}")


def keep_fluent(documents: DataFrame, vocabulary_file: str, text: str = "text", bands: dict[str, Band] | None = None) -> DataFrame:
    """The rows of ``documents`` that ``measure_fertility`` keeps, with all their columns."""
    load = _measurer(vocabulary_file, bands)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = load()
        for block in blocks(batches, text):
            yield block.filter(measured(block.column(text))[COLUMNS.index("kept")])

    return documents.mapInArrow(keep, documents.schema)
