"""The trie of conversations against one built turn by turn. All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from nestflow.llm import prefix_trie
from nestflow.llm.prefix_trie import conversation_trie, gather_turns


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) if children[node] else 1
        saved[node] = own + sum(saved[child] for child in children[node])
    ends = {node: ",".join(str(i) for i, n in sorted(found) if n == len(node)) for node, found in members.items()}
    return sorted((min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, found in members.items())


@pytest.mark.parametrize("shard_turns, width, seed", [(20_000, 32, 1), (60, 2, 2), (25, 3, 3), (7, 1, 4)])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, shard_turns, width, seed):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "WIDTH", width)
    rng = np.random.default_rng(seed)
    words = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "é\U0001f600")]
    rows = [[words[i] for i in rng.integers(0, 1 + rng.integers(1, 4), rng.integers(0, 7))] for _ in range(150)]
    rows += [rows[0]] * 40 + [[words[0]] * 50, [words[0]] * 45, [], [], [("a", "bc")], [("ab", "c")]]
    conversations = [(int(i) - 20, turns) for i, turns in zip(rng.permutation(len(rows)), rows)]
    table = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role: string, text: string>>").selectExpr("*", "1 AS depth", "2 AS key")
    assert sorted(map(tuple, conversation_trie(table).collect()), key=lambda row: row[:2]) == plain_trie(conversations)


def test_nulls_count_as_empty_and_no_conversations_give_no_nodes(spark):
    kind = "conv_id long, turns array<struct<role: string, text: string>>"
    found = conversation_trie(spark.createDataFrame([(5, None), (3, [None]), (4, [(None, "")]), (None, [("a", "b")])], kind)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(3, 0, 3), (3, 1, 2)]
    assert conversation_trie(spark.createDataFrame([], kind)).collect() == []
    turnless = conversation_trie(spark.createDataFrame([(5, []), (6, [])], kind)).collect()
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves) for r in turnless] == [(5, 2, 0, 1)]


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "b", "2"), (1, None, None, "x"), (1, 0, "a", None), (1, 2, "a", "3"), (None, 0, "a", "b")], "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gather_turns(turns).collect()] == [(1, [("", "x"), ("a", ""), ("a", "3"), ("b", "2")])]
