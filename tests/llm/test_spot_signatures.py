"""Fingerprints of prose, worked out by hand, and the search for near duplicates against comparing all."""

import zlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.spot_signatures import NEAR, likeness, near_documents, with_signatures
from llm.texts import SCHEMA, documents


def marks(*signatures):
    return sorted({zlib.crc32(s.encode()) for s in signatures})


def test_signatures_by_hand(spark):
    texts = {
        "The river runs past the OLD mill.": marks("the river runs", "the old mill"),
        "of the and a river-bank": marks("of river bank", "the river bank", "and river bank", "a river bank"),
        "Home | News | Sport": marks("home", "news", "sport"),
        "": [],
        " ... ": [],
        None: [],
    }
    rows = spark.createDataFrame([(t, "mine") for t in texts], "text string, words string")
    found = {r.text: r.signatures for r in with_signatures(rows).collect()}
    assert found == texts


def test_likeness(spark):
    sets = spark.createDataFrame([([1, 2, 3, 4], [3, 4, 5]), ([], []), ([1], []), ([7, 8], [7, 8])], "a array<bigint>, b array<bigint>")
    assert [r[0] for r in sets.select(likeness("a", "b")).collect()] == [0.4, 1.0, 0.0, 1.0]
    assert [r[0] for r in sets.select(likeness("a", "b", 0.8)).collect()] == [0.0, 1.0, 0.0, 1.0]


@pytest.mark.parametrize("least", [NEAR, 0.5, 1.0])
def test_search_equals_comparing_all(spark, least):
    rows = documents(150, 4)
    marked = with_signatures(spark.createDataFrame(rows + [(None, "one", None, None, None)], SCHEMA)).select("doc_id", "signatures")
    sets = {r.doc_id: set(r.signatures) for r in marked.collect() if r.doc_id is not None}
    queries = marked.where(F.col("doc_id") % 2 == 0)
    expected = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in sets for b in sets if a % 2 == 0 and a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])
    }
    found = near_documents(queries, marked, least).collect()
    assert len(found) == len(expected) > 5 and {(r.query_id, r.doc_id): r.likeness for r in found} == expected
    assert near_documents(queries.limit(0), marked).count() == 0


def test_a_very_long_text(spark):
    text = "the river runs past an old mill and on " * 50_000
    (found,) = with_signatures(spark.createDataFrame([(text,)], "text string")).collect()
    assert len(found.signatures) == 4
