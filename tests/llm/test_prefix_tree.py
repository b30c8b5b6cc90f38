"""The tree of conversation openings against a plain count of all prefixes of made-up chats."""

import collections
import hashlib
import random

import numpy as np
import pytest

from projectlens.llm import jobs, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_tree(chats):
    nodes = {}
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            nodes.setdefault(tuple(chats[conv][:depth]), ([], []))[0].append(conv)
        nodes[tuple(chats[conv])][1].append(conv)
    children = collections.Counter(path[:-1] for path in nodes if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, (convs, _) in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return collections.Counter(
        (min(convs), len(path), min(nodes[path[:-1]][0]) if path else None, len(convs), children[path], leaves[path],
         saved[path], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
        for path, (convs, ends) in nodes.items())


@pytest.mark.parametrize("shards", [1, 8, 60])
def test_tree_equals_plain_count(spark, shards):
    rng = random.Random(shards)
    say = [("user", "hi"), ("user", ""), ("assistant", "é"), ("a", "b"), ("", "ab")]
    chats = {c * 7919: [rng.choice(say) for _ in range(rng.choice([0, 1, 2, 3, 5, 8]))] for c in range(400)}
    chats |= {-c: [say[0]] * 4 for c in range(1, 200)} | {10 ** 9: [say[0]] * 300}
    rows = [(c, turn, role or None, text or None, "n") for c, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        tree = jobs.conversation_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
        assert collections.Counter(map(tuple, tree.collect())) == plain_tree(chats)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_turns_without_order_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, None, "b", "x", None), (1, 0, "a", "y", None), (2, 0, "b", "x", None)], SCHEMA)
    tree = prefix_tree.prefix_tree(prefix_tree.conversation_ends(turns)).orderBy("depth").collect()
    assert [(r.depth, r.conv_id, r.n_convs, r.n_leaves, r.saved_size) for r in tree] == [
        (0, 1, 2, 1, 1), (1, 1, 2, 1, 1), (2, 1, 1, 1, 0)]
    assert prefix_tree.prefix_tree(prefix_tree.conversation_ends(turns.limit(0))).count() == 0


def test_trie_holds_exactly_what_was_added():
    rng = np.random.default_rng(3)
    chats = sorted({tuple(rng.integers(1, 30, rng.integers(0, 6))) for _ in range(3000)})
    starts = np.cumsum([0, *map(len, chats)])
    trie = prefix_tree.build(np.array([turn for chat in chats for turn in chat]), starts)
    prefixes = {chat[:depth] for chat in chats for depth in range(len(chat) + 1)}
    assert np.count_nonzero(trie.check >= 0) == len(prefixes)
    for prefix in prefixes:
        node = np.array([0])
        for turn in prefix:
            node = trie.step(node, turn)
        followers = {turn for turn in range(1, 30) if trie.step(node, turn)[0] >= 0}
        assert followers == {turn for turn in range(1, 30) if (*prefix, turn) in prefixes}
