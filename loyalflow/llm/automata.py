"""Probabilistic automata inferred from example strings.

The examples form a prefix tree with counts. States are then merged when a Hoeffding bound
finds no difference between their stop and transition frequencies, nor between those of the
states that follow (the ALERGIA method). What remains describes the format of the examples.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable

#: Letters of one class are alike to a format; every other character is a class of its own.
CLASSES = {
    **dict.fromkeys(string.digits, "0"),
    **dict.fromkeys("abcdef", "a"),
    **dict.fromkeys(string.ascii_lowercase[6:], "g"),
    **dict.fromkeys("ABCDEF", "A"),
    **dict.fromkeys(string.ascii_uppercase[6:], "G"),
}


class Automaton:
    """States are numbers; ``next`` maps a state's symbols to the state and times that follow."""

    UNSEEN = 0.5  # pseudo-count of each stop or symbol that a state never had

    def __init__(self, examples: Iterable[str], alpha: float = 0.05) -> None:
        self.passed, self.stopped, self.next = [0], [0], [{}]
        for example in examples:
            self._add(example)
        self.bound = math.sqrt(math.log(2 / alpha) / 2)
        self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        for letter in example:
            symbol = CLASSES.get(letter, letter)
            self.passed[state] += 1
            follower, times = self.next[state].get(symbol, (len(self.next), 0))
            if not times:
                self.passed.append(0)
                self.stopped.append(0)
                self.next.append({})
            self.next[state][symbol] = follower, times + 1
            state = follower
        self.passed[state] += 1
        self.stopped[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.stopped[a] / n - self.stopped[b] / m) > most:
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                (x, i), (y, j) = (self.next[s].get(symbol, (None, 0)) for s in (a, b))
                if abs(i / n - j / m) > most:
                    return False
                if i and j:
                    pairs.append((x, y))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree of the prefix tree to a state and its followers."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.passed[into] += self.passed[state]
            self.stopped[into] += self.stopped[state]
            for symbol, (follower, times) in self.next[state].items():
                if symbol in self.next[into]:
                    known, before = self.next[into][symbol]
                    self.next[into][symbol] = known, before + times
                    pairs.append((known, follower))
                else:
                    self.next[into][symbol] = follower, times

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            # States next to the kept ones, the most frequent first.
            edges = [(-times, state, symbol, follower) for state in kept for symbol, (follower, times) in self.next[state].items()]
            open_edges = [edge for edge in edges if edge[3] not in set(kept)]
            if not open_edges:
                break
            _, state, symbol, follower = min(open_edges)
            match = next((known for known in kept if self._alike(known, follower)), None)
            if match is None:
                kept.append(follower)
            else:
                self.next[state][symbol] = match, self.next[state][symbol][1]
                self._fold(match, follower)
        self.kept = kept

    def bits(self, text: str) -> float:
        """Log2 likelihood of the format of ``text``."""
        state, total = 0, 0.0
        for letter in text:
            followers, n = self.next[state], self.passed[state]
            state, times = followers.get(CLASSES.get(letter, letter), (0, 0))
            total += math.log2((times + self.UNSEEN) / (n + self.UNSEEN * (len(followers) + 2)))
        followers, n = self.next[state], self.passed[state]
        return total + math.log2((self.stopped[state] + self.UNSEEN) / (n + self.UNSEEN * (len(followers) + 2)))
