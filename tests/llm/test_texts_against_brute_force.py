"""Operators on pairs and passages against plain versions over small made-up documents."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import components
from ledgerline.functions.components import connected_components
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.similar_texts import similar_classes
from ledgerline.plans.storage import Scratch
from llm.texts import SCHEMA, documents


def frame(spark, rows):
    """The rows with two that have no id, and with columns that bear names of the operators' own."""
    nameless = [(None, rows[3][1], None, None, None), (None, "one", None, None, None)]
    return spark.createDataFrame(rows + nameless, SCHEMA).selectExpr("*", "1 AS token", "2 AS n_shingles", "'x' AS places", "3 AS id").repartition(5)


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def shingles(text, width):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_classes(spark, width, percent):
    rows = documents()
    sets = {r[0]: shingles(r[1], width) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    found = similar_classes(frame(spark, rows), width, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), expected[i]) for i, s in sets.items()}
    assert len(found) == len(rows) and len(links) > 10


def test_large_groups_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.similar_texts.BLOCK", 4)
    test_similar_classes(spark, 3, 90)


def test_remove_repeats(spark):
    rows = documents(seed=2)
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {q for p in range(len(own) - 12) if first[tuple(own[p : p + 13])] < i for q in range(p, p + 13)}
        expected[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    found = remove_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 300


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_classes(none).collect() == []
    assert remove_repeats(none).collect() == []


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"), "c").collect()
    nodes = {n for link in links for n in link}
    assert {r.id: r.component for r in found} == smallest_reachable(nodes, links)


def test_long_chains_take_few_rounds(spark):
    class Counted(Scratch):
        saved = 0

        def save(self, df, name):
            self.saved += 1
            return super().save(df, name)

    scratch = Counted(spark, "test")
    chain = spark.range(0, 2000, 1, 16).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(16)
    found = connected_components(chain, scratch, "c").agg(F.count("*"), F.countDistinct("id"), F.max("component")).first()
    assert tuple(found) == (2001, 2001, 0)
    assert scratch.saved <= 6


def test_components_of_text_nodes_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_stars", lambda batches: (components._contracted([b]) for b in batches))
    links = [(f"é{i * 7 % 50}", f"z{i * 11 % 60}") for i in range(40)] + [("b", "a"), ("c", "b"), ("d", "c")]
    found = connected_components(spark.createDataFrame(links, "a string, b string").repartition(20), Scratch(spark, "test"), "c").collect()
    assert {r.id: r.component for r in found} == smallest_reachable({n for link in links for n in link}, links)
