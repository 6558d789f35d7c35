"""The trie of conversations against one built turn by turn. All chat turns are made up for the tests."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from churnkit.llm import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "turn int, extra string, conv_id long, role string, text string"


def brute_force(turns):
    """Nodes of the trie of ``turns``, as rows of conversation_trie.trie_nodes."""
    paths = defaultdict(list)
    for turn, _, conv_id, role, text in turns:
        if conv_id is not None:
            paths[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in paths.items()}
    members = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    rows = []
    for p, own in members.items():
        saved = sum((len(members[q]) - 1) * len(WORD.findall(q[-1][1])) for q in below[p] if q)
        leaves = sum(len(below[q]) == 1 for q in below[p])
        ends = ",".join(str(c) for c in own if paths[c] == p)
        parent = members[p[:-1]][0] if p else None
        children = sum(len(q) == len(p) + 1 for q in below[p])
        rows.append((own[0], len(p), parent, len(own), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_turns():
    draw = random.Random(3)
    turns = []
    for conv_id in range(400):
        # Few different turns, so beginnings repeat; a third of all conversations are equal.
        size = 4 if conv_id % 3 == 0 else draw.randint(1, 7)
        for turn in range(size):
            text = "same words" if conv_id % 3 == 0 else draw.choice(["a", "b c", "", None, "é 世界 d"])
            turns.append((turn, "x", conv_id, draw.choice(["user", None]) if conv_id % 3 else "user", text))
    turns += [(None, "x", 7, "system", "first"), (0, "x", None, "user", "lost"), turns[0], turns[0], (5, "x", -4, "user", "long " * 5000)]
    return turns


@pytest.mark.parametrize("container_bytes", [4 << 20, 3000, 50])
def test_trie_equals_brute_force(spark, monkeypatch, container_bytes):
    monkeypatch.setattr(conversation_trie, "_CONTAINER_BYTES", container_bytes)
    turns = made_up_turns()
    paths = conversation_trie.conversation_paths(spark.createDataFrame(turns, SCHEMA).repartition(5))
    found = conversation_trie.trie_nodes(paths)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(turns)


def test_conversations_without_turns_count_at_the_root(spark):
    paths = spark.createDataFrame([(2, b""), (1, b""), (3, b"x" * 16 + b"\0\0\0\5")], "conv_id long, path binary")
    root, leaf = sorted(map(tuple, conversation_trie.trie_nodes(paths).collect()), key=lambda row: row[1])
    assert root == (1, 0, None, 3, 1, 1, 0, sha256(b"1,2").hexdigest())
    assert leaf == (3, 1, 1, 1, 0, 1, 0, sha256(b"3").hexdigest())


def test_no_conversations(spark):
    paths = conversation_trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.trie_nodes(paths).count() == 0
