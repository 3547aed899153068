"""The tree of shared beginnings against one that lists the members of every beginning."""

import hashlib
import random
from collections import defaultdict

import pytest

from adlens.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for begin in members:
        if begin:
            children[begin[:-1]].add(begin)
    leaves, saved = defaultdict(int), defaultdict(int)
    for begin, found in members.items():
        for depth in range(len(begin) + 1):
            leaves[begin[:depth]] += not children[begin]
            saved[begin[:depth]] += (len(found) - 1) * len(begin[-1][1].split()) if begin else 0
    for begin, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(begin))
        parent = min(members[begin[:-1]]) if begin else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield min(found), len(begin), parent, len(found), len(children[begin]), leaves[begin], saved[begin], digest


@pytest.mark.parametrize("block", [1, 3, 5000])
def test_nodes_equal_a_plain_tree(spark, block):
    """Made-up conversations of few different turns, many of them copies; some have no turn."""
    rnd = random.Random(block)
    turn = lambda: (rnd.choice(["user", "assistant"]), rnd.choice(["yes", "no no", "", "a b c"]))
    conversations = {k: [turn() for _ in range(rnd.choice([0, 1, 2, 3, 5, 16, 33]))] for k in range(-20, 180)}
    conversations |= {k: conversations[3] for k in range(200, 260)}
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.nodes(spark.createDataFrame(rows, TURNS).repartition(5), ids, block)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_nodes(conversations), key=str)


def test_long_lists_are_digested_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LISTED", 7)
    pieces = list(conversation_trie.list_ids((b"x", k) for k in range(50)))
    assert [n for _, _, n, _ in pieces] == [7] * 7 + [1]
    expected = hashlib.sha256(",".join(map(str, range(50))).encode()).hexdigest()
    assert list(conversation_trie.join_lists(iter(pieces))) == [(b"x", 0, 50, expected)]


def test_odd_turns(spark):
    """A null turn comes first, null roles and texts are empty, repeated turns count, and rows without id do not."""
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 5, "", ""), (2, 9, "user", "b"), (2, 9, "user", "b"), (None, 1, "user", "z")]
    found = conversation_trie.nodes(spark.createDataFrame([(*r, "x") for r in rows], TURNS))
    expected = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_nodes(expected), key=str)
    assert conversation_trie.nodes(spark.createDataFrame([], TURNS)).count() == 0
