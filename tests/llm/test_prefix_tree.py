"""The prefix tree of conversations against one built with dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from loyalflow.llm import conversation_trie

# All turns are made up for these tests.
SCHEMA = "conv_id long, turn long, role string, text string, node string, path string, depth int"


def _table(spark, rows):
    return spark.createDataFrame([(*row, "n", "p", 1) for row in rows], SCHEMA)


def _expected(built):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in built.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = own + sum(saved[x] for x in children[node])
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(built[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(ends.encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return rows


def _conversations():
    chosen, built = random.Random(0), {}
    for conv in range(60):
        start = built[chosen.randrange(conv)][: chosen.randint(0, 6)] if conv else ()
        built[conv * 7 % 61] = built[conv] = start + tuple((chosen.choice(["user", "assistant"]), f"{chosen.choice('abé')} turn") for _ in range(chosen.randint(0, 3)))
    return built


def _rows(built):
    return [(conv, k, role, text) for conv, turns in built.items() for k, (role, text) in enumerate(turns)]


def test_tree_equals_one_of_dictionaries(spark):
    built = _conversations()
    built |= dict.fromkeys(range(1000, 1700), (("system", "same"), ("user", "words")))
    turns = conversation_trie.gather_turns(_table(spark, _rows(built)))
    silent = spark.createDataFrame([(conv, None) for conv, own in built.items() if not own], turns.schema)
    rows = conversation_trie.build_trie(turns.union(silent)).collect()
    assert len(rows) == len(set(rows)) and {tuple(row) for row in rows} == _expected(built)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    for name, value in {"SLICE": 8, "LARGEST": 8, "IDS": 2}.items():
        monkeypatch.setattr(conversation_trie, name, value)
    built = {conv: turns for conv, turns in _conversations().items() if turns}
    turns = conversation_trie.gather_turns(_table(spark, _rows(built)))
    assert {tuple(row) for row in conversation_trie.build_trie(turns).collect()} == _expected(built)


def test_odd_turns_have_a_place(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (3, 0, "user", None), (None, 0, "user", "lost")]
    turns = conversation_trie.gather_turns(_table(spark, rows))
    built = {1: (("", "a"), ("user", "b")), 2: (("", "a"), ("user", "b"), ("user", "b")), 3: (("user", ""),)}
    assert {tuple(row) for row in conversation_trie.build_trie(turns).collect()} == _expected(built)


@pytest.mark.parametrize("rows", [[], [(None, 0, "user", "lost")]])
def test_no_conversations_have_no_tree(spark, rows):
    assert conversation_trie.build_trie(conversation_trie.gather_turns(_table(spark, rows))).collect() == []
