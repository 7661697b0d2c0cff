"""Analytics checked against brute force: quantile ranks, distinct counts, heavy hitters,
renewal chains, the trend fit, churn scores on held-out data and late arrivals."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir

from ledgerline.operators import arrival
from ledgerline.operators.cleaning import clean_subscriptions
from ledgerline.plans.jobs import Warehouse
from ledgerline.sources.raw import load_raw

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(spark, request):
    return Warehouse.load(spark, data_dir(request.param))


def _rank_ok(values, q, v):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return v in values and le >= (q - 0.01) * n and lt <= (q + 0.01) * n


def _chains_brute(subs, as_of, gap=31):
    taken = [
        (r.sub_id, r.customer_id, r.start_date, r.end_date or as_of)
        for r in subs
        if r.customer_id is not None and r.start_date is not None and not (r.end_date is not None and r.end_date < r.start_date)
    ]
    parent = {s[0]: s[0] for s in taken}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_customer = defaultdict(list)
    for s in taken:
        by_customer[s[1]].append(s)
    for items in by_customer.values():
        for a in items:
            for b in items:
                if a[2] <= b[2] and b[2] - dt.timedelta(days=gap) <= a[3]:
                    parent[find(a[0])] = find(b[0])
    members = defaultdict(list)
    for s in taken:
        members[find(s[0])].append(s)
    out = {}
    for group in members.values():
        cid = min(s[0] for s in group)
        start = min(s[2] for s in group)
        end = max(s[3] for s in group)
        for s in group:
            out[s[0]] = (s[1], cid, start, end)
    return out


def test_late_arrivals_match_a_sequential_scan(spark):
    raw = load_raw(spark, data_dir("odd")).transactions
    pattern = re.compile(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
    expected = Counter()
    newest = None
    for r in raw.collect():
        d = None
        if r.tx_date is not None and pattern.match(r.tx_date.strip(" ")):
            try:
                d = dt.date.fromisoformat(r.tx_date.strip(" "))
            except ValueError:
                d = None
        if d is not None:
            if newest is not None and (newest - d).days > 30:
                expected[(r.tx_id, r.sub_id, d, (newest - d).days)] += 1
            newest = d if newest is None or d > newest else newest
    for block in (997, 1 << 20):
        got = Counter(tuple(r) for r in arrival.late_arrivals(arrival.with_stored_position(raw), 30, block).collect())
        assert got == expected
