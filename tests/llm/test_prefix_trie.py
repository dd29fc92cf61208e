"""The prefix trie against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from citylake.llm import prefix_trie as P


def in_memory(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), above, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


def collected(trie):
    digests = P.list_digests(trie.ends, P.NODE, "conv_id")
    rows = trie.nodes.join(digests, P.NODE, "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sha256")
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Invented conversations: many copies, shared beginnings, long ones, and some without turns."""
    chooser = random.Random(8)
    found = {}
    for conv in range(400):
        shared = [("user" if k % 2 == 0 else "assistant", chooser.choice(["é", "yes", ""]) if k % 3 else "hello") for k in range(chooser.randint(0, 7))]
        own = [("user", f"{conv} {k}") for k in range(chooser.choice([0, 0, 1, 4]))]
        found[conv - 7] = shared + own
    long_one = [("user", str(k)) for k in range(300)]
    found[5000], found[5001], found[5002] = long_one, long_one[:250] + [("user", "other")] * 40, long_one
    return found


@pytest.mark.parametrize("cells", [P.MIN_CELLS, 2048, 64])
def test_equals_trie_built_in_memory(spark, conversations, monkeypatch, cells):
    """Also if many or all of the sketch's counters are shared by several prefixes."""
    for name in ("MIN_CELLS", "MAX_CELLS"):
        monkeypatch.setattr(P, name, cells)
    monkeypatch.setattr(P, "CHUNK", min(cells, P.CHUNK) // 4)
    rows = [(c, k, role, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert collected(P.prefix_trie(frame, ids)) == in_memory(conversations)


def test_order_ties_and_empty_tables(spark):
    schema = "conv_id int, turn long, role string, text string"
    rows = [(1, None, "a", "x"), (1, 1, None, "y"), (1, 1, None, "y"), (2, 0, "a", "x"), (2, 3, "", "y"), (2, 4, "", "y")]
    found = collected(P.prefix_trie(spark.createDataFrame(rows, schema)))
    assert found == in_memory({c: [("a", "x"), ("", "y"), ("", "y")] for c in (1, 2)})
    assert P.prefix_trie(spark.createDataFrame([], schema)).nodes.count() == 0
