"""The prefix trie of conversations against a plain one; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.llm import trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = leaves[opening] or 1
        if opening:
            saved[opening] += (len(members[opening]) - 1) * len(opening[-1][1])
            children[opening[:-1]] += 1
            leaves[opening[:-1]] += leaves[opening]
            saved[opening[:-1]] += saved[opening]
    rows = set()
    for opening, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        rows.add((min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs),
                  children[opening], leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def grown_conversations(seed, n):
    """Conversations that branch off earlier ones at any turn, copies and empty ones among them."""
    chance, found = random.Random(seed), {}
    for i in range(n):
        taken = found[chance.choice(list(found))] if found else []
        fresh = [(chance.choice(["user", ""]), chance.choice(["x", "yy", "ä😀", ""]))
                 for _ in range(chance.choice([0, 0, 1, 2, 9, 20]))]
        found[i * 7 % 1009 - 50] = taken[:chance.randrange(30)] + fresh
    return found


@pytest.mark.parametrize("seed, block", [(1, 8), (2, 3), (3, 1)])
def test_every_opening_is_a_node(spark, monkeypatch, seed, block):
    monkeypatch.setattr(trie, "ID_RANGE", 16)
    conversations = grown_conversations(seed, 150)
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).withColumn("node", F.lit("a column of the caller")).repartition(5)
    got = [tuple(r) for r in trie.prefix_trie(turns, ids, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 5, "r", None), (2, 0, "", "a"), (2, 1, "r", ""), (None, 0, "lost", "row"),
            (3, 0, "r", "same"), (3, 0, "r", "same"), (4, 0, "r", "long " * 50_000)]
    got = {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == plain_trie({1: [("", "a"), ("r", "")], 2: [("", "a"), ("r", "")], 3: [("r", "same")] * 2,
                              4: [("r", "long " * 50_000)]})


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(none).collect() == []
    only = trie.prefix_trie(none, spark.createDataFrame([(7,), (5,), (None,)], "conv_id long"))
    assert {tuple(r) for r in only.collect()} == plain_trie({5: [], 7: []})
