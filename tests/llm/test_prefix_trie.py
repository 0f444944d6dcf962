"""The tree of shared beginnings against a plain Python version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from velocast.llm import prefix_trie
from velocast.llm.prefix_trie import DoubleArray, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed: int, n: int, longest: int, choices: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that often start alike."""
    rng = np.random.default_rng(seed)
    return {int(c): [("user" if i % 2 else "bot", "say " * int(k)) for i, k in enumerate(rng.integers(0, choices, rng.integers(0, longest)))]
            for c in rng.permutation(10 * n)[:n]}


def found(spark, conversations) -> list[tuple]:
    rows = [(c, i, *turn, "own") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str)


def test_tree_equals_the_one_by_hand(spark):
    conversations = made_up(1, 300, 7, 3)
    assert found(spark, conversations) == by_hand(conversations)


def test_conversations_of_many_segments(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", 3)
    conversations = made_up(2, 60, 20, 2) | {1000 + i: [("user", "same")] * 50 for i in range(20)}
    assert found(spark, conversations) == by_hand(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, "bot", "x"), (1, 0, "bot", "x"), (None, 1, "user", "lost"),
            (2, 5, "user", "first"), (2, 9, "", "")]
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in prefix_tree(
        spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()}
    assert got[1, 0] == (2, 1) and got[1, 1][0] == 2 and sum(depth == 4 for _, depth in got) == 1
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_transitions_of_a_double_array():
    rng = np.random.default_rng(3)
    trie, states = DoubleArray(), np.array([0])
    for width in (40, 3, 1, 5):
        edges = np.array([(s, c) for s in states for c in np.sort(rng.choice(200, width, replace=False))])
        trie.add(*edges.T)
        states = trie.step(*edges.T)
        assert len(set(states.tolist())) == len(edges) and (states > 0).all()
        known = set(map(tuple, edges.tolist()))
        others = np.array([(s, c) for s in edges[:50, 0] for c in range(0, 200, 7) if (s, c) not in known])
        assert (trie.step(*others.T) == prefix_trie.FREE).all()
