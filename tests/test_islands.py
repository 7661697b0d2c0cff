"""Island numbering across blocks equals a sequential scan, also for one dominant key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.islands import number_islands


def _sequential(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[3], r[1]))
        reach, island = None, 0
        for _k, rid, start, end in items:
            if reach is None or start > reach:
                island += 1
            reach = end if reach is None else max(reach, end)
            out[rid] = island
    return out


@pytest.mark.parametrize("blocks", [1, 7, 32])
def test_matches_sequential_scan_with_a_dominant_key(spark, blocks):
    rnd = random.Random(blocks)
    rows = []
    for i in range(3000):
        # Made-up intervals: key "big" holds most rows, a few small keys the rest.
        key = "big" if i % 10 else f"k{i % 7}"
        start = rnd.randint(0, 5000)
        rows.append((key, i, start, start + rnd.randint(0, 40)))
    df = spark.createDataFrame(rows, "key string, rid int, s int, e int")
    got = number_islands(df, "key", [F.col("s"), F.col("e"), F.col("rid")], F.col("s"), F.col("e"), blocks)
    assert {r.rid: r._island for r in got.collect()} == _sequential(rows)
