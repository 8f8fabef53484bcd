"""Shared beginnings against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cartwise.llm.conversation_trie import shared_beginnings

TURNS = "conv_id long, turn int, role string, text string, node string"


def every_beginning(conversations):
    """The expected rows for {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for name in sorted(conversations):
        said = tuple(conversations[name])
        ends[said].append(name)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(name)
    rows = []
    for start, names in members.items():
        below = [x for x in members if x[:len(start)] == start]
        rows.append((
            names[0], len(start), members[start[:-1]][0] if start else None, len(names),
            sum(len(x) == len(start) + 1 for x in below), sum(not any(y[:-1] == x for y in members if y) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
            hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(found):
    return sorted((tuple(row) for row in found.collect()), key=str)


@pytest.mark.parametrize("most", [1, 3, 1000])
def test_equals_plain_count(spark, most):
    # Made-up turns: many conversations begin alike, some are equal, one is much longer.
    chance = np.random.default_rng(4)
    conversations = {n: [("user", "ab"[chance.integers(2)] * int(chance.integers(3))) for _ in range(chance.integers(1, 6))] for n in range(80)}
    conversations |= {100 + n: [("user", "same"), ("bot", "yes")] * 4 + [("user", str(n % 3))] for n in range(20)}
    conversations[200] = [("user", "same"), ("bot", "yes")] * 40
    rows = [(name, turn, role, text, "extra") for name, said in conversations.items() for turn, (role, text) in enumerate(said)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    assert rows_of(shared_beginnings(turns, most=most)) == every_beginning(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 1, "user", None), (2, 5, "", "first"), (2, 7, "user", ""), (None, 1, "user", "nobody's"),
            (3, 1, "user", "é𝄞"), (3, 2, "user", "é𝄞"), (4, 9, "user", "é𝄞")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    conversations = {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "é𝄞")] * 2, 4: [("user", "é𝄞")]}
    assert rows_of(shared_beginnings(turns)) == every_beginning(conversations)
    ids = spark.createDataFrame([(4,), (9,), (9,), (None,)], "conv_id long")
    assert rows_of(shared_beginnings(turns, ids, most=1)) == every_beginning(conversations | {9: []})
    assert shared_beginnings(turns.limit(0)).isEmpty()
