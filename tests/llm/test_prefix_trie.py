"""The trie of beginnings against plain Python, on conversations made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from quire.llm import prefix_trie


def brute(talks):
    """Per node: smallest conversation, its parent's, conversations, children, leaves, saved bytes, digest of those that end there."""
    through = defaultdict(list)
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            through[tuple(turns[:d])].append(i)
    out = {}
    for node, ids in through.items():
        below = [n for n in through if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in through if m)]
        saved = sum((len(through[n]) - 1) * len(((n[-1][1] if n else "") or "").encode()) for n in below)
        ends = ",".join(map(str, sorted(i for i in ids if len(talks[i]) == len(node))))
        out[len(node), min(ids), len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(), min(through[node[:-1]]) if node else None] = 1
    return out


@pytest.mark.parametrize("subtree", [256, 2])
def test_trie_equals_brute_force(spark, monkeypatch, subtree):
    """With small limits, most nodes are above the shards, queues spill and digests are taken in parts."""
    monkeypatch.setattr(prefix_trie, "SUBTREE", subtree)
    monkeypatch.setattr(prefix_trie, "UPPER_NODES", 1 << 16 if subtree > 2 else 1000)
    rng = random.Random(4)
    talks = {i: [(rng.choice("ua"), rng.choice(["hi", "é", "", None])) for _ in range(rng.choice([0, 1, 2, 3, 7]))] for i in range(120)}
    talks |= {i: [("u", "hello"), ("a", "what now?")] for i in range(200, 260)}
    rows = [(i, None if k == 0 else k, role, text, 5) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows += [(i, None, None, None, 5) for i in talks] + [(None, 1, "u", "lost", 5)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    nodes, ends = prefix_trie.build_trie(df, "conv_id", "turn", ["role", "text"], "text")
    digests = {r.node: r.sha256 for r in prefix_trie.digest_members(ends, "conv_id").collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {(r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, digests.get(r.node, nothing), r.parent_conv_id): 1 for r in nodes.collect()}
    assert got == brute(talks)


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    nodes, ends = prefix_trie.build_trie(df, "conv_id", "turn", ["role", "text"], "text")
    assert nodes.count() == ends.count() == 0


def test_queue_gives_back_what_it_spilled():
    queue = prefix_trie.SpillingQueue(50)
    items = [(random.Random(i).randint(-9, 0), bytes([i % 7]), i) for i in range(5000)]
    for item in items:
        queue.push(item)
    for place in sorted({i[:2] for i in items}):
        assert sorted(queue.pop_at(place)) == sorted(i for i in items if i[:2] == place)
