"""The conversation trie against a plain dictionary of all openings, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from sortie.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, inside in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x and y for y in members)]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), sum(len(x) == len(node) + 1 for x in below), len(leaves),
                  sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations with shared openings, exact copies, one common first turn and one long chain of prefixes."""
    chance = random.Random(seed)
    out = {}
    for c in range(n):
        turns = [("user", "hello")] if chance.random() < 0.5 else []
        turns += [(chance.choice(["user", "assistant"]), chance.choice(["", "é", "yes", "no?"])) for _ in range(chance.randrange(6))]
        out[c * 7 - 5] = out[chance.choice(list(out))] if out and chance.random() < 0.3 else turns
    chain = [("user", str(k)) for k in range(30)]
    return out | {10_000 + k: chain[:k] for k in range(0, 31, 3)}


@pytest.mark.parametrize("paths_at_once", [conversation_trie.PATHS_AT_ONCE, 2])
def test_trie_equals_plain_version(spark, monkeypatch, paths_at_once):
    monkeypatch.setattr(conversation_trie, "PATHS_AT_ONCE", paths_at_once)
    conversations = made_up(paths_at_once, 150)
    rows = [(c, k, r, t, "x", 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_busy_parents(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BUSY_PARENTS", 40)  # a parent with over three children is a busy one
    conversations = {c: [("user", str(c % 9)), ("user", str(c))] for c in range(60)}
    rows = [(c, k, r, t, None, None) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    assert {tuple(r) for r in conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()} == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(None, 0, "user", "lost", None, None), (1, 5, "user", "b", None, None), (1, None, None, None, None, None), (2, 0, "", "", None, None), (2, 1, "user", "b", None, None),
            (3, 0, "user", "x", None, None), (3, 0, "user", "x", None, None)]
    got = {tuple(r) for r in conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == plain_trie({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "x"), ("user", "x")]})
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
