"""The prefix trie of conversations, compared with one built in plain Python. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from feedforge.llm import prefix_trie as trie


def by_hand(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def nodes(spark, conversations, block=trie.BLOCK):
    turns = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    paths = trie.conversation_paths(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    empty = spark.createDataFrame([(c, "") for c, turns in conversations.items() if not turns], "conv_id bigint, path string")
    return sorted((tuple(r) for r in trie.prefix_trie(paths.union(empty), block).collect()), key=str)


@pytest.mark.parametrize("block", [1, 2, 7, 4096])
def test_equals_plain_python_whatever_the_blocks(spark, block):
    rng = random.Random(block)
    turns = [("user", "a"), ("user", "éé"), ("assistant", "a"), ("", ""), ("user:", "long text")]
    conversations = {rng.randrange(10**6): tuple(rng.choices(turns, (5, 1, 1, 1, 1), k=rng.randrange(6))) for _ in range(300)}
    conversations |= {10**7 + i: (turns[0], turns[1]) for i in range(60)} | {5: (turns[0],) * 300}
    assert nodes(spark, conversations, block) == by_hand(conversations)


def test_odd_tables(spark):
    assert nodes(spark, {3: ()}) == by_hand({3: ()})
    turns = spark.createDataFrame([(1, None, None, "b"), (1, 0, "user", None), (None, 1, "user", "x"), (2, 7, "", "b"), (2, 8, "user", ""), (2, 8, "user", "")], "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.depth): r.n_convs for r in trie.prefix_trie(trie.conversation_paths(turns)).collect()}
    assert rows == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
    assert trie.prefix_trie(trie.conversation_paths(turns.limit(0))).collect() == []
