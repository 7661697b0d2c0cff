"""Overlaps, scores, receivables, repairs and profiles, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ledgerline.functions.ranks import lower_counts
from ledgerline.operators import accounts, cleaning, overlaps, profile, receivables, repairs
from ledgerline.plans import jobs
from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.sources.raw import load_export, load_raw

FOLDERS = ["sf0.001", "odd"]
SUBSCRIPTIONS = "sub_id string, customer_id string, plan_type string, start_date date, end_date date, amount decimal(12,2)"


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def overlaps_by_pairs(subscriptions):
    """Conflicts found by comparing every two subscriptions of a customer and plan."""
    owned = defaultdict(list)
    for s in subscriptions:
        if s.customer_id is not None and s.plan_type is not None and s.start_date and (s.end_date is None or s.end_date >= s.start_date):
            owned[s.customer_id, s.plan_type].append(s)
    found = {}
    for group in owned.values():
        links = {
            a.sub_id: {
                b.sub_id for b in group
                if a is not b and a.start_date <= (b.end_date or dt.date.max) and b.start_date <= (a.end_date or dt.date.max)
            }
            for a in group
        }
        for start in links:
            reached, todo = set(), [start]
            while todo:
                at = todo.pop()
                if at not in reached:
                    reached.add(at)
                    todo.extend(links[at])
            if links[start]:
                found[start] = (len(links[start]), min(reached))
    return found


def conflicts(frame):
    return {r.sub_id: (r.conflicts, r.conflict_group) for r in frame.collect()}


def test_overlaps(spark, folder):
    s = cleaning.clean_subscriptions(load_raw(spark, folder).subscriptions)
    assert conflicts(jobs.subscription_overlap_conflicts(spark, folder)) == overlaps_by_pairs(s.collect())


def test_overlaps_of_a_customer_with_thousands_of_subscriptions(spark):
    first = dt.date(2020, 1, 1)
    made = [
        (f"s{i:05d}", "c", "Monthly", first + dt.timedelta(i * 37 % 2900), None if i % 97 == 0 and i > 1500 else first + dt.timedelta(i * 37 % 2900 + i % 3), Decimal(1))
        for i in range(2000)
    ]
    s = spark.createDataFrame(made, SUBSCRIPTIONS)
    found = conflicts(overlaps.subscription_overlap_conflicts(s))
    assert found == overlaps_by_pairs(s.collect())
    assert sum(n for n, _ in found.values()) % 2 == 0


def test_rfm_scores(spark, folder):
    raw = load_raw(spark, folder)
    known = {r.customer_id for r in cleaning.clean_customers(raw.customers).collect()}
    subs = {r.sub_id: r for r in cleaning.clean_subscriptions(raw.subscriptions).collect()}
    paid = defaultdict(lambda: [dt.date.min, 0, Decimal(0)])
    for p in cleaning.dedup_transactions(raw.transactions).collect():
        s = subs.get(p.sub_id)
        if p.status == "Success" and p.tx_date and s and s.customer_id in known:
            total = paid[s.customer_id]
            total[0], total[1], total[2] = max(total[0], p.tx_date), total[1] + 1, total[2] + (s.amount or 0)
    n = len(paid)
    columns = [sorted(v[i] for v in paid.values()) for i in range(3)]

    def score(i, value):
        return 1 + 5 * sum(v < value for v in columns[i]) // n

    expected = {(c, *v, *[score(i, v[i]) for i in range(3)]) for c, v in paid.items()}
    assert {tuple(r) for r in jobs.customer_rfm_scores(spark, folder).collect()} == expected


def test_ranks_with_ties_and_without_one_big_window(spark):
    values = spark.range(1000).select((F.col("id") % 7).alias("v")).unionByName(spark.createDataFrame([(None,)], "v bigint"))
    found = {r.v: (r.rows, r.lower) for r in lower_counts(values, "v", blocks=3).collect()}
    counts = Counter(i % 7 for i in range(1000))
    assert found == {v: (counts[v], sum(counts[w] for w in range(v))) for v in range(7)}


def add_months(day, n):
    y, m = divmod(day.year * 12 + day.month - 1 + n, 12)
    last = (dt.date(y + (m == 11), (m + 1) % 12 + 1, 1) - dt.timedelta(1)).day
    return dt.date(y, m + 1, min(day.day, last))


def test_receivables(spark, folder):
    as_of = jobs.EXPORT_AS_OF
    raw = load_raw(spark, folder)
    paid = Counter(p.sub_id for p in cleaning.dedup_transactions(raw.transactions).collect() if p.status == "Success" and p.tx_date and p.tx_date <= as_of)
    expected = set()
    for s in cleaning.clean_subscriptions(raw.subscriptions).collect():
        if not s.start_date or s.amount is None or (s.end_date and s.end_date < s.start_date):
            continue
        due, step = [], 12 if s.plan_type == "Annual" else 1
        while (day := add_months(s.start_date, len(due) * step)) <= min(as_of, s.end_date or as_of):
            due.append(day)
        unpaid = due[paid[s.sub_id]:]
        if unpaid:
            ages = [(as_of - d).days for d in unpaid]
            parts = [sum(lo <= a <= hi for a in ages) * s.amount for lo, hi in ((0, 30), (31, 60), (61, 90), (91, 10**6))]
            expected.add((s.sub_id, s.customer_id, len(unpaid), unpaid[0], len(unpaid) * s.amount, *parts))
    assert {tuple(r) for r in jobs.receivables_aging(spark, folder).collect()} == expected


def test_periods_that_begin_on_the_31st(spark):
    s = spark.createDataFrame([("s", "c", "Monthly", dt.date(2024, 1, 31), None, Decimal(10))], SUBSCRIPTIONS)
    none = spark.createDataFrame([], "sub_id string, tx_date date, status string")
    found = {day: receivables.receivables_aging(s, none, day).first() for day in ("2024-02-28", "2024-02-29", "2024-04-30")}
    assert [found[d].unpaid_periods for d in found] == [1, 2, 4]
    assert found["2024-04-30"][5:] == (Decimal(20), 0, Decimal(20), 0)  # 0, 30, 61 and 90 days old


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_edits_equal_comparing_all(spark):
    words = ["", "a", "b", "ab", "ba", "abc", "abd", "acb", "aab", "abab", "baba", "é1", "é2", "e1", "😀x", "x", "😀y"]
    texts = spark.createDataFrame([(w,) for w in words], "reference string")
    found = {tuple(r) for r in repairs.one_edit_apart(texts, texts.withColumnRenamed("reference", "key")).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_keys_are_not_collected_to_find_repairs(spark):
    keys = spark.range(100).selectExpr("concat('CU', id) key")
    pairs = repairs.one_edit_apart(spark.createDataFrame([("CU1x",)], "reference string"), keys)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {r.key for r in pairs.collect()} == {"CU1", *[f"CU1{i}" for i in range(10)]}


def test_repairs_report_ambiguity(spark):
    keys = spark.createDataFrame([("K100",), ("K101",), ("K205",), (" K300",)], "k string")
    clean = keys.where("k <> ' K300'")
    refs = spark.createDataFrame([("K10",), ("K10",), ("K20S",), ("K300",), ("K100",), ("Z",), (None,)], "r string")
    found = {tuple(r) for r in repairs.reference_repairs(refs, "r", clean, keys, "k").collect()}
    assert found == {("K10", 2, 2, None), ("K20S", 1, 1, "K205")}


def test_repairs_of_the_exports(spark, folder):
    raw = load_raw(spark, folder)
    c, s, t = cleaning.clean_customers(raw.customers), cleaning.clean_subscriptions(raw.subscriptions), cleaning.dedup_transactions(raw.transactions)
    expected = set()
    for name, refs, keys, raw_keys in (
        ("subscriptions", s.select("customer_id"), c.select("customer_id"), raw.customers.select("customer_id")),
        ("transactions_clean", t.select("sub_id"), s.select("sub_id"), raw.subscriptions.select("sub_id")),
    ):
        known = {r[0].strip(" ") for r in raw_keys.collect() if r[0] is not None}
        keys = [r[0] for r in keys.collect()]
        for ref, n in Counter(r[0] for r in refs.collect() if r[0] is not None and r[0] not in known).items():
            near = [k for k in keys if one_edit(ref, k)]
            if near:
                expected.add((name, ref, n, len(near), near[0] if len(near) == 1 else None))
    assert {tuple(r) for r in jobs.orphan_reference_repairs(spark, folder).collect()} == expected


def test_profile(spark, folder):
    expected = set()
    for name in RAW_SCHEMAS:
        table = load_export(spark, folder, name)
        held = table.collect()
        for i, column in enumerate(table.columns):
            values = Counter(r[i] for r in held if r[i] is not None)
            top = min(values, key=lambda v: (-values[v], v.encode()), default=None)
            blank = sum(n for v, n in values.items() if not v.strip(" "))
            expected.add((name, column, len(held), len(held) - sum(values.values()), blank, len(values), top, values[top] if top is not None else 0))
    assert len(expected) == 25
    assert {tuple(r) for r in jobs.raw_export_profile(spark, folder).collect()} == expected


def test_profile_of_an_empty_table(spark):
    found = profile.profile_columns(spark.createDataFrame([], RAW_SCHEMAS["raw_charges"]), "raw_charges").collect()
    assert [tuple(r)[2:] for r in found] == [(0, 0, 0, 0, None, 0)] * 3


def test_scores_need_payments(spark, folder):
    w = jobs.Warehouse.load(spark, folder)
    assert accounts.customer_rfm_scores(w.customers, w.subscriptions, w.payments.limit(0)).count() == 0
