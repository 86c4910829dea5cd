"""The trie of made-up conversations against plain dictionaries of prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from fixturelab.llm import prefix_trie


def _plain(conversations):
    """Nodes and their ending conversations, from each conversation's list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len((n[-1][1] if n else "").split()) for n in below)
        out[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs),
                                      sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
                                      hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
    return out


def _built(spark, rows, ids=None, **limits):
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string, words string").repartition(3)
    every = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    trie = prefix_trie.prefix_trie(turns, every, **limits)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.end_digests(trie.ends).collect()}
    rows = trie.nodes.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                   digests.get((r.conv_id, r.depth), hashlib.sha256().hexdigest())) for r in rows}


@pytest.mark.parametrize("container_turns, stretch", [(4096, 4096), (12, 3)])
def test_every_prefix_is_a_node(spark, monkeypatch, container_turns, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    rng = random.Random(3)
    talks = {c: [("user", rng.choice("ab") * rng.randint(1, 2) + " x"), *[("bot", rng.choice(["y z", "", "w"])) for _ in range(rng.randint(0, 7))]]
             for c in range(0, 240, 3)}
    talks |= {1000 + c: [("user", "same"), ("bot", "long answer")] * 5 for c in range(20)}  # copies of one conversation
    talks[7] = [("user", "a x")] + [("bot", "y z")] * 60
    talks[8] = []
    rows = [(c, k + 1, r or None, t or None, "?") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    assert _built(spark, rows, list(talks), container_turns=container_turns) == _plain(talks)


def test_conversations_without_turns_and_no_conversations(spark):
    assert _built(spark, [], [5, 3]) == _plain({5: [], 3: []})
    assert _built(spark, []) == {}


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "b", "last"), (1, None, "a", "first"), (1, 2, None, "second"), (1, 2, "a", "third"), (1, 2, "a", "third"),
            (2, 9, None, None), (None, 1, "a", "of no conversation")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = sorted((r.conv_id, r.position, r.text) for r in prefix_trie.numbered(turns).collect())
    assert found == [(1, 1, "first"), (1, 2, "second"), (1, 3, "third"), (1, 4, "third"), (1, 5, "last"), (2, 1, None)]
