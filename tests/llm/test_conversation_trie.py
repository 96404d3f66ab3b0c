"""The trie of conversations against one built with dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidewater.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(rows):
    members, sequences = {}, []
    for conv_id, turns in rows:
        sequence = tuple((role or "", text or "") for role, text in turns or [])
        sequences.append((conv_id, sequence))
        for depth in range(len(sequence) + 1):
            members.setdefault(sequence[:depth], []).append(conv_id)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        bytes_saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += bytes_saved
    result = []
    for node, convs in members.items():
        ends = sorted(c for c, sequence in sequences if sequence == node)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        result.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node], digest))
    return sorted(result, key=repr)


def trie(spark, rows):
    return sorted((tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)


def made_up_conversations(seed, n, length, choices):
    """Random turns from a small set, so that openings and whole conversations repeat."""
    rnd = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant", None) for text in ("", "é", "yes", "no", None)][:choices]
    ids = rnd.sample(range(5 * n), n)
    return [(i, [rnd.choice(turns) for _ in range(rnd.randrange(length))]) for i in ids]


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_nodes_match_brute_force(spark, partitions):
    """Runs of a few conversations each, so that most nodes reach a border."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for seed, n, length, choices in ((1, 60, 7, 3), (2, 80, 4, 2), (3, 50, 12, 15)):
            rows = made_up_conversations(seed, n, length, choices)
            assert trie(spark, rows) == brute_force(rows)
        common = [(i, [("user", "hello"), ("assistant", "hi")]) for i in range(100)]
        rows = common + [(200, [("user", "hello"), ("assistant", "hi"), ("user", "bye")]), (201, [("user", "hello")]), (202, None)]
        assert trie(spark, rows) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    rows = [(1, []), (2, None), (3, [("user", "a" * 100_000)] * 300), (3, [("user", "a" * 100_000)] * 300)]
    assert trie(spark, rows) == brute_force(rows)
    assert trie(spark, [(5, [("user", "x")])]) == brute_force([(5, [("user", "x")])])
    assert trie(spark, [(None, [("user", "x")])]) == []
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
