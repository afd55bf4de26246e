"""The conversation trie against one built node by node. All chat turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from feedline.llm import conversation_trie
from feedline.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, ids int, key string"  # extra columns with names that the operator uses


def trie_by_hand(conversations):
    members = collections.defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    rows = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(seed):
    rng = random.Random(seed)
    talks = {}
    for conv_id in rng.sample(range(10_000), 300):
        if talks and rng.random() < 0.6:
            start = rng.choice(list(talks.values()))
            start = start[: rng.randint(0, len(start))]
        else:
            start = []
        more = [(rng.choice(["user", "bot", ""]), rng.choice(["", "é", "hi", "yes", "no"])) for _ in range(rng.choice([0, 0, 1, 3, 40 if seed == 2 else 5]))]
        talks[conv_id] = start + more
    same = [("user", "hello"), ("bot", "hello again")]
    return talks | {20_000 + i: same for i in range(200 if seed else 0)}


@pytest.mark.parametrize(("seed", "shards"), [(0, 1), (1, 7), (2, 30), (3, 200)])
def test_nodes_equal_a_trie_by_hand(spark, seed, shards, monkeypatch):
    monkeypatch.setattr(conversation_trie, "COLUMNS", 4 if seed == 3 else 16)
    talks = made_up_conversations(seed)
    rows = [(c, i or None, role or None, text or None, 1, "k") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    names = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(shards))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = prefix_trie(spark.createDataFrame(rows, SCHEMA), names).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((tuple(r) for r in got), key=str) == trie_by_hand(talks)


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, "user", "lost"), (5, None, None, None), (5, None, None, None), (7, 1, "user", "x" * 100_000)]
    want = trie_by_hand({5: [("", ""), ("", "")], 7: [("user", "x" * 100_000)]})
    assert sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=str) == want
    alone = prefix_trie(spark.createDataFrame([], schema), spark.createDataFrame([(3,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == trie_by_hand({3: []})
