"""The prefix tree of conversations against a plain dictionary of all prefixes."""

import random
from collections import defaultdict

import pytest

from ledgerline.llm.conversation_trie import medians_first, prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(told):
    """(conv_id, depth, parent, n_convs, n_children, n_leaves, saved) of every prefix of {conv_id: turns}."""
    members = defaultdict(list)
    for conv_id, turns in told.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = sum(not any(len(c) == len(m) + 1 and c[:-1] == m for c in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in below), leaves, saved))
    return found


def made_up(n, seed):
    """Chat turns made up for the test: few different ones, so that many conversations begin alike."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "héllo 😀"), ("bot", "hi"), ("", ""), ("bot", "a longer answer"), ("a", "b:"), ("a:", "b")]
    told = {i * 7: tuple(rng.choices(turns, [6, 2, 2, 1, 1, 1, 1], k=rng.randint(1, 7))) for i in range(n)}
    same = told[0]
    return told | {10_000 + i: same for i in range(n)} | {5: (turns[0],) * 60, 6: (turns[0],) * 59}


@pytest.mark.parametrize("range_turns", [1 << 20, 60])
def test_nodes_equal_all_prefixes(spark, range_turns):
    told = made_up(90, 3)
    rows = [(c, t, *turn) for c, turns in told.items() for t, turn in enumerate(turns)]
    silent = spark.createDataFrame([(c,) for c in (5, 800_000, 800_001, None)], "conv_id long")
    nodes, ends = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), silent, range_turns)
    found = [tuple(r)[:7] for r in nodes.collect()]
    told |= {800_000: (), 800_001: ()}
    assert len(found) == len(set(found)) and set(found) == brute_force(told)
    by_end = defaultdict(set)
    for r in ends.collect():
        by_end[r.sequence].add(r.conv_id)
    at_node = {(min(by_end[r.sequence]), r.depth) for r in nodes.where("sequence IS NOT NULL").collect()}
    expected = defaultdict(set)
    for c, turns in told.items():
        expected[turns].add(c)
    assert sorted(map(sorted, by_end.values())) == sorted(map(sorted, expected.values()))
    assert at_node == {(min(ids), len(turns)) for turns, ids in expected.items()}


def test_odd_rows(spark):
    # Chat turns made up for the test: nulls, ties and repeated rows, with a column of the operator's own name.
    rows = [(1, None, None, None), (1, 2, "b", "x"), (1, 2, "a", "x"), (1, 2, "a", "x"), (None, 1, "a", "x"), (2, 0, "", "")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'mine' AS path", "0 AS sizes")
    nodes, _ = prefix_tree(turns)
    empty, a, b = ("", ""), ("a", "x"), ("b", "x")
    assert {tuple(r)[:7] for r in nodes.collect()} == brute_force({1: (empty, a, a, b), 2: (empty,)})


def test_no_conversations(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_medians_come_first():
    assert list(medians_first(7)) == [3, 5, 6, 4, 1, 2, 0]
