"""The prefix tree of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from freightlens.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def reference_tree(conversations):
    """Rows of the report for conversations as {conv_id: [(role, text), ...]}."""
    members, ends, parent, number, words = {0: []}, defaultdict(list), {}, {}, {0: 0}
    for conv in sorted(conversations):
        node = 0
        members[0].append(conv)
        for turn in conversations[conv]:
            if (node, turn) not in number:
                new = number[node, turn] = len(number) + 1
                parent[new], members[new], words[new] = node, [], len(turn[1].encode().split())
            node = number[node, turn]
            members[node].append(conv)
        ends[node].append(conv)
    children, depth, leaves, saved = Counter(parent.values()), {0: 0}, Counter(), Counter()
    for node in sorted(parent):
        depth[node] = depth[parent[node]] + 1
    for node in sorted(members, reverse=True):
        leaves[node] += children[node] == 0
        saved[node] += (len(members[node]) - 1) * words[node]
        if node:
            leaves[parent[node]] += leaves[node]
            saved[parent[node]] += saved[node]
    return sorted((members[n][0], depth[n], members[parent[n]][0] if n else -1, len(members[n]), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def report(tree):
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in tree.collect())


@pytest.fixture(scope="module")
def conversations():
    # Made-up chat turns: single letters that often agree, one very long conversation and one that many repeat.
    rng = random.Random(4)
    found = {c: [(rng.choice(["user", "assistant"]), rng.choice("ab") * rng.randrange(2) + " x") for _ in range(rng.randrange(1, 7))] for c in range(60)}
    found[70] = [("user", "ä  b\tc")] * 200
    found[71] = found[70][:130] + [("user", "b")]
    return found | {c: found[1] for c in range(100, 300)}


def rows(conversations):
    return [(c, i, *turn, 7) for c, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("band", [None, 1, 3, 64])
def test_tree_matches_one_built_turn_by_turn(spark, conversations, band, monkeypatch):
    turns = spark.createDataFrame(rows(conversations), "conv_id long, turn long, role string, text string, depth int").repartition(5)
    if band:
        monkeypatch.setattr(prefixes, "LEAST_BAND", band)
        monkeypatch.setattr(prefixes, "isqrt", lambda n: band)
    if band == 1:
        turns = turns.where("turn < 6")
        conversations = {c: t[:6] for c, t in conversations.items()}
    assert report(prefixes.tree_report(turns)) == reference_tree(conversations)


def test_nulls_ties_and_conversations_without_turns(spark):
    turns = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (2, 0, "", "first"), (None, 1, "user", "nobody's"), (3, 1, "a", "b"), (4, 1, "", "ab")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 9, 9, None)], "conv_id long")
    want = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 3: [("a", "b")], 4: [("", "ab")], 9: []}
    assert report(prefixes.tree_report(frame, ids)) == reference_tree(want)


def test_no_conversations(spark):
    assert prefixes.tree_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_digests_over_several_spans(spark):
    ids = {b"a": [5, -3, 1000, 2, 999], b"b": [7]}
    frame = spark.createDataFrame([(bytearray(k), v) for k, x in ids.items() for v in x + x[:1]], "k binary, v long")
    assert {bytes(r.k): r.digest for r in prefixes.joined_digests(frame, "k", "v", span=10).collect()} == \
        {k: hashlib.sha256(",".join(map(str, sorted(x))).encode()).hexdigest() for k, x in ids.items()}
