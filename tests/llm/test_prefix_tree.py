"""The tree of shared beginnings against a plain Python version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, key string, shard int"


def by_hand(conversations):
    """conversations: conv_id -> [(role, text), ...]."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    rows = []
    for node, convs in members.items():
        under = [other for other in members if other[:len(node)] == node]
        children = lambda n: sum(len(other) == len(n) + 1 and other[:len(n)] == n for other in under)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                     sum(not children(n) for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                     digest(c for c in convs if len(conversations[c]) == len(node))))
    return sorted(rows, key=str)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_a_plain_version(spark, seed):
    # Invented turns; few different ones, so that beginnings are often shared, and one conversation that is very long.
    draw = random.Random(seed)
    some = {draw.randrange(10**6): [(draw.choice("us"), draw.choice(["a", "é", ""])) for _ in range(draw.choice([0, 1, 2, 3, 5, 20]))]
            for _ in range(60)}
    some |= {2_000_000 + i: [("u", "a")] * 2 for i in range(30)} | {3_000_000: [("u", "a")] * 50}
    rows = [(conv, i, role, text or None, "k", 1) for conv, turns in some.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in some], "conv_id long")
    assert found(tree.prefix_tree(tree.turn_ids(spark.createDataFrame(rows, SCHEMA)), ids)) == by_hand(some)


def test_odd_turns(spark):
    # Invented: no conversation, no turn number, repeated rows.
    rows = [(None, 1, "u", "x", "k", 1), (1, None, "u", "first", "k", 1), (1, 2, None, None, "k", 1), (1, 2, None, None, "k", 1)]
    nodes = tree.prefix_tree(tree.turn_ids(spark.createDataFrame(rows, SCHEMA)))
    assert found(nodes) == by_hand({1: [("u", "first"), ("", ""), ("", "")]})
    assert tree.prefix_tree(tree.turn_ids(spark.createDataFrame([], SCHEMA))).count() == 0
