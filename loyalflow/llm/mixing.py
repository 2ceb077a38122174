"""A bit predictor for spelled words: logistic mixing of hashed contexts.

A word is coded letter by letter (bytes, then a space). A first bit tells whether the letter is
one of 32 usual ones, which take five more bits; others take eight. For every bit, several
contexts look up how often 0 and 1 followed them in training. Their log odds are summed
with weights, which are chosen by how well known the two most exact contexts are and fitted to all
training words. A last table corrects each predicted probability by what really followed it.

Contexts are the last three letters at most. There are only so many of these, however large the
corpus, so tables of a fixed size hold their counts. For the same reason, letters with equal
contexts are counted, learned from and priced once for all words that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loyalflow.llm.text import letters_of, mix

SLOTS = 1 << 21
CONTEXTS = 4
LEVELS = 8  # of how often a context was seen
BINS = 33  # of a predicted probability
STEPS = 4097  # of the log odds from -16 to 16 that bits are priced at
RIDGE = 10.0  # letters that speak for the weights a mixer starts with
START = 0.3
#: The space, the letters a to z, marks of Latin text, and the byte that begins its accented letters.
USUAL = b" abcdefghijklmnopqrstuvwxyz.,'-\xc3"
CODES = np.full(256, len(USUAL), np.uint8)
CODES[list(USUAL)] = np.arange(len(USUAL))
SLICE = 1 << 17  # letters that are priced or counted at a time


@dataclass
class Letters:
    """Letters with their contexts: each key is a letter, the three before it and its word's group."""

    key: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, group: np.ndarray) -> "Letters":
        """The letters of some words in order, each word followed by a space. Groups are below 2^28."""
        raw, ends = letters_of(words)
        byte = np.insert(raw, ends[1:], ord(" ")).astype(np.int64)
        size = np.diff(ends) + 1
        place = np.arange(len(byte)) - np.repeat(np.cumsum(size) - size, size)
        key = np.repeat(group.astype(np.int64), size) << 35 | byte
        for k in range(1, 4):
            key[k:] |= np.where(place[k:] >= k, byte[:-k] + 1, 0) << (9 * k - 1)
        return cls(key)

    @property
    def byte(self) -> np.ndarray:
        return self.key & 255

    @property
    def contexts(self) -> np.ndarray:
        """CONTEXTS rows of hashes of what stands before each letter."""
        key = self.key.astype(np.uint64)
        group = (key >> np.uint64(35)) + np.uint64(1) << np.uint64(40)
        last = {k: key >> np.uint64(8) & np.uint64((1 << 9 * k) - 1) for k in (1, 2, 3)}
        contexts = [last[3], last[2] | group, last[2], last[1] | group]
        return np.stack([mix(x ^ np.uint64(k) << np.uint64(60)) for k, x in enumerate(contexts)])

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The bits of all letters in steps: which letters, their slots by context, and the bit."""
        code, every = CODES[self.byte], self.contexts
        rare = code == len(USUAL)
        yield np.arange(len(code)), _slots(every, np.uint64(1)), rare.astype(np.int64)
        for at, value, size in ((np.flatnonzero(~rare), code, 5), (np.flatnonzero(rare), self.byte, 8)):
            contexts, value = every[:, at], value[at].astype(np.uint64)
            node = np.full(len(at), size, np.uint64)
            for k in range(size - 1, -1, -1):
                bit = value >> np.uint64(k) & np.uint64(1)
                yield at, _slots(contexts, node), bit.astype(np.int64)
                node = node << np.uint64(1) | bit


def _slots(contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Table slots of the contexts at a node of the letter's code."""
    mixed = (contexts + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(43)).astype(np.int64)


def count_bits(key: np.ndarray, times: np.ndarray, counts: np.ndarray) -> None:
    """Add to ``counts`` how often 0 and 1 followed each context slot: CONTEXTS x SLOTS x 2."""
    flat = counts.reshape(CONTEXTS, -1)
    for begin in range(0, len(key), SLICE):
        weight = times[begin : begin + SLICE].astype(counts.dtype)
        for at, slots, bit in Letters(key[begin : begin + SLICE]).bits():
            for k in range(CONTEXTS):
                np.add.at(flat[k], slots[k] * 2 + bit, weight[at])


def _odds(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.log((one + 0.02) / (zero + 0.02))


def _level(times: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(times + 1) * 0.75, LEVELS - 1).astype(np.uint8)


class Mixer:
    """Weights by gate, one for each context and a constant, and the last correction."""

    def __init__(self) -> None:
        self.weights = np.full((LEVELS * LEVELS, CONTEXTS + 1), START)
        self.seen = np.zeros((BINS * LEVELS, 2))
        self.odds = self.level = self.cost = np.empty(0)

    def _cell(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(odds * 2) + BINS // 2, 0, BINS - 1).astype(np.int64) * LEVELS + gate // LEVELS

    def errors(self, counts: np.ndarray, key: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What ``adapt`` needs to know of some letters; the sums over several parts can be added.

        The letters are part of the counts, so each is predicted without one occurrence of itself.
        """
        gates, inputs = len(self.weights), CONTEXTS + 1
        loss, slope, curve, seen = np.zeros(1), np.zeros((gates, inputs)), np.zeros((gates, inputs, inputs)), np.zeros_like(self.seen)
        for begin in range(0, len(key), SLICE):
            weight = times[begin : begin + SLICE].astype(float)
            for at, slots, bit in Letters(key[begin : begin + SLICE]).bits():
                found = np.stack([counts[k, slots[k]] for k in range(CONTEXTS)])
                found[:, np.arange(len(bit)), bit] -= 1
                zero, one = np.maximum(found, 0).transpose(2, 0, 1)
                level = _level(zero[:2] + one[:2]).astype(np.int64)
                gate, n = level[0] * LEVELS + level[1], weight[at]
                x = np.concatenate([_odds(zero, one), np.full((1, len(bit)), START)])
                odds = np.clip(np.einsum("ij,ji->i", self.weights[gate], x), -16, 16)
                chance = 1 / (1 + np.exp(-odds))
                loss += n @ np.logaddexp(0, np.where(bit, -odds, odds))
                seen += np.bincount(self._cell(odds, gate) * 2 + bit, n, seen.size).reshape(seen.shape)
                for i in range(inputs):
                    slope[:, i] += np.bincount(gate, n * (bit - chance) * x[i], gates)
                    for j in range(i + 1):
                        curve[:, i, j] += np.bincount(gate, n * chance * (1 - chance) * x[i] * x[j], gates)
        return np.concatenate([part.ravel() for part in (loss, slope, curve, seen)])

    def adapt(self, errors: np.ndarray) -> tuple[float, np.ndarray]:
        """Take over the corrections; return the loss with these weights, and better weights (a Newton step)."""
        gates, inputs = self.weights.shape
        loss, slope, curve, seen = np.split(errors, np.cumsum([1, gates * inputs, gates * inputs * inputs]))
        self.seen = seen.reshape(self.seen.shape)
        curve = curve.reshape(gates, inputs, inputs)
        curve = curve + np.tril(curve, -1).transpose(0, 2, 1) + RIDGE * np.eye(inputs)
        slope = slope.reshape(gates, inputs) - RIDGE * (self.weights - START)
        return float(loss[0]), self.weights + np.linalg.solve(curve, slope[:, :, None])[:, :, 0]

    def keep_tables(self, counts: np.ndarray) -> None:
        """Make the tables that ``bits`` reads."""
        self.odds = np.stack([_odds(x[:, 0], x[:, 1]) for x in counts]).astype(np.float16)
        self.level = np.stack([_level(x.sum(1)) for x in counts[:2]])
        self.cost = self._costs()

    def _costs(self) -> np.ndarray:
        """Bits that a 0 and a 1 cost, by steps of the log odds and the first context's level."""
        odds, gate = np.repeat(np.linspace(-16, 16, STEPS), LEVELS), np.tile(np.arange(LEVELS) * LEVELS, STEPS)
        cell, plain = self._cell(odds, gate), 1 / (1 + np.exp(-odds))
        zero, one = self.seen[cell].T
        chance = np.clip((plain + (one + 20 * plain) / (zero + one + 20)) / 2, 1e-9, 1 - 1e-9)
        return -np.log2(np.concatenate([1 - chance, chance])).astype(np.float32)

    def bits(self, words: pa.Array, group: np.ndarray) -> np.ndarray:
        """Bits that each word costs."""
        if not len(words):
            return np.zeros(0)
        letters = pa.array(Letters.of(words, group).key).dictionary_encode()
        cost = self._letter_bits(letters.dictionary.to_numpy())[letters.indices.to_numpy()]
        size = np.diff(letters_of(words)[1]) + 1
        return np.add.reduceat(cost, np.cumsum(size) - size)

    def _letter_bits(self, key: np.ndarray) -> np.ndarray:
        out = np.zeros(len(key))
        weights = np.ascontiguousarray(self.weights.T, np.float32)
        for begin in range(0, len(key), SLICE):
            cost = out[begin : begin + SLICE]
            for at, slots, bit in Letters(key[begin : begin + SLICE]).bits():
                level = self.level[0].take(slots[0]).astype(np.int64)
                gate = level * LEVELS + self.level[1].take(slots[1])
                odds = weights[-1].take(gate) * np.float32(START)
                for k in range(CONTEXTS):
                    odds += weights[k].take(gate) * self.odds[k].take(slots[k])
                step = ((np.clip(odds, -16, 16) + 16) * ((STEPS - 1) / 32) + 0.5).astype(np.int64)
                cost[at] += self.cost.take((bit * STEPS + step) * LEVELS + level)
        return out
