"""The tree of shared beginnings against a plain count. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from caudal.llm import conversation_tree

TURNS = "conv_id long, turn int, role string, text string, depth int, path string"


def plain(conversations):
    """Every node of (conv_id, sequence) pairs, from the members of each beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, inside in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def nodes(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.mark.parametrize("shard_turns", [1 << 20, 60])
def test_nodes_are_those_of_a_plain_count(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", shard_turns)
    pick, rows, expected = random.Random(2), [], []
    for conv_id in range(300):
        # A third of all conversations are copies of one.
        turns = tuple((pick.choice(("user", "")), "hé" * pick.randint(0, 3)) for _ in range(pick.randint(1, 7)))
        turns = (("user", "same"),) * 4 if conv_id % 3 == 0 else turns
        expected.append((conv_id, turns))
        rows += [(conv_id, None if k == 0 else k, role or None, text or None, 0, "x") for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "in no conversation", 0, "x"))
    pick.shuffle(rows)
    silent = spark.createDataFrame([(900, [])], conversation_tree.sequences(spark.createDataFrame([], TURNS)).schema)
    conversations = conversation_tree.sequences(spark.createDataFrame(rows, TURNS)).unionAll(silent)
    assert nodes(conversation_tree.prefix_nodes(conversations)) == plain([*expected, (900, ())])


def test_no_conversations_give_no_nodes(spark):
    empty = conversation_tree.sequences(spark.createDataFrame([], TURNS))
    assert conversation_tree.prefix_nodes(empty).count() == 0


def test_the_double_array_finds_every_sequence():
    pick = np.random.default_rng(3)
    sizes = pick.integers(0, 12, 2000)
    codes = pick.zipf(1.3, sizes.sum()) % 500
    trie = conversation_tree.DoubleArray(codes, sizes)
    starts, slot_of = np.cumsum(sizes) - sizes, {}
    for start, size, end in zip(starts, sizes, trie.ends):
        at = 0
        for code in codes[start:start + size]:
            up, at = at, trie.base[at] + code
            assert trie.check[at] == up
        assert at == end and slot_of.setdefault(tuple(codes[start:start + size]), end) == end
    assert len(set(slot_of.values())) == len(slot_of)
