"""Subscription versions and the reports on charges, against sequential versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import data_dir

from ledgerline.operators import charges, cleaning, history
from ledgerline.plans import jobs
from ledgerline.schemas import RAW_CHARGES, RAW_SUBSCRIPTION_CHANGES, RAW_TRANSACTIONS
from ledgerline.sources.raw import load_export, load_raw

STATE = history.STATE


def rows(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


def sequential_history(raw_changes):
    """Versions found by walking through each subscription's records in order."""
    saved = defaultdict(set)
    for r in history.typed_changes(raw_changes).collect():
        if r.sub_id is not None and r.changed_at is not None:
            saved[r.sub_id, r.changed_at].add(tuple(r[c] for c in STATE))
    versions = defaultdict(list)
    for (sub_id, at), states in sorted(saved.items()):
        if len(states) == 1:
            state = next(iter(states))
            if not versions[sub_id] or versions[sub_id][-1][0] != state:
                versions[sub_id].append((state, at))
    return {s: v for s, v in versions.items() if v}


def as_rows(versions):
    return {
        (sub_id, *state, at, following[1] if following else None)
        for sub_id, found in versions.items()
        for (state, at), following in zip(found, [*found[1:], None])
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_walk_through_the_records(spark, folder):
    changes = load_export(spark, data_dir(folder), "raw_subscription_changes")
    expected = as_rows(sequential_history(changes))
    assert rows(history.subscription_history(changes)) == expected
    assert rows(history.subscription_history(changes.orderBy("amount", "sub_id"))) == expected


def change(sub, at, amount="10", currency="EUR", plan="Monthly", start="2024-01-01", end=None):
    return (sub, "c1", plan, start, end, amount, currency, at)


def changes_frame(spark, *records):
    return spark.createDataFrame(list(records), RAW_SUBSCRIPTION_CHANGES)


def test_a_busy_subscription_spans_blocks(spark):
    records = [change("s", f"2024-01-{1 + i // 24:02d} {i % 24:02d}:00:00", str(i // 3)) for i in range(600)]
    changes = changes_frame(spark, *records, change("t", "2024-01-05 00:00:00"))
    found = rows(history.subscription_history(changes))
    assert len(found) == 201 and found == as_rows(sequential_history(changes))


def test_unusable_records_are_kept_with_their_reason(spark):
    changes = changes_frame(
        spark,
        change(None, "2024-01-01 00:00:00"),
        change("a", "2024-01-01T00:00:00Z"),
        change("a", "2024-02-30 00:00:00"),
        change("b", "2024-01-01 00:00:00", "1"),
        change(" b", "2024-01-01 00:00:00 ", "2"),
        change("c", "2024-01-01 23:59:59"),
        change("c", "2024-01-01 23:59:59"),
    )
    reasons = sorted(r.reason for r in history.unusable_changes(changes).collect())
    assert reasons == ["conflicting records at one time"] * 2 + ["no sub_id"] + ["no valid changed_at"] * 2
    assert [r.sub_id for r in history.subscription_history(changes).collect()] == ["c"]
    assert history.subscription_history(changes.limit(0)).count() == 0


def months_until(last):
    month = dt.date(2018, 1, 1)
    while month <= last:
        yield month
        month = next_month(month)


def next_month(month, n=1):
    y, m = divmod(month.year * 12 + month.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def test_price_change_outcomes_month_by_month(spark):
    as_of = dt.date(2026, 6, 30)
    changes = load_export(spark, data_dir("sf0.001"), "raw_subscription_changes")
    totals = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0])
    for found in sequential_history(changes).values():
        def in_force(month):
            past = [state for state, at in found if at <= dt.datetime(month.year, month.month, 1)]
            return dict(zip(STATE, past[-1])) if past else None

        latest = dict(zip(STATE, found[-1][0]))
        for month in months_until(as_of):
            old, new = in_force(month), in_force(next_month(month))
            if not old or old["amount"] is None or new["amount"] is None or any(old[c] != new[c] for c in ("plan_type", "currency")):
                continue
            start, end = latest["start_date"], latest["end_date"]
            if start is None or start > month or (end and end < next_month(month)):
                continue
            kind = "raise" if new["amount"] > old["amount"] else "cut" if new["amount"] < old["amount"] else "none"
            total = totals[month, old["currency"], kind]
            share = 1 if old["plan_type"] == "Annual" else 12
            total[0] += 1
            total[1] += old["amount"] * share
            total[2] += new["amount"] * share
            total[3] += bool(end and end < next_month(month, 4))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in history.price_change_outcomes(changes, as_of).collect()}
    assert found.keys() == totals.keys()
    for key, (n, old, new, ended) in totals.items():
        known = next_month(key[0], 4) - dt.timedelta(1) <= as_of
        got = found[key]
        assert got[0] == n and abs(got[1] - old / 12) < Decimal("0.000001") and abs(got[2] - new / 12) < Decimal("0.000001")
        assert got[3] == (ended if known else None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exports(request, spark):
    folder = data_dir(request.param)
    raw = load_raw(spark, folder)
    return {
        "folder": folder,
        "t": cleaning.dedup_transactions(raw.transactions).collect(),
        "raw_t": raw.transactions.collect(),
        "owner": {r.sub_id: r.customer_id for r in cleaning.clean_subscriptions(raw.subscriptions).collect()},
        "charges": charges.typed_charges(load_export(spark, folder, "raw_charges")).collect(),
        "changes": load_export(spark, folder, "raw_subscription_changes"),
    }


def charges_by_id(exports):
    found = defaultdict(set)
    for c in exports["charges"]:
        if c.tx_id is not None:
            found[c.tx_id].add((c.charged_amount, c.currency))
    return found


def trimmed(tx_id):
    return None if tx_id is None else tx_id.strip(" ")


def nulls_last(p):
    return [(v is None, v or "") for v in (p.tx_date, p.sub_id, p.status)]


def test_cash_by_month(spark, exports):
    first = {}
    for p in sorted((p for p in exports["t"] if p.tx_date and p.tx_id is not None and p.status in charges.MOVES_MONEY), key=nulls_last):
        first.setdefault(trimmed(p.tx_id), p)
    cash = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for tx_id, found in charges_by_id(exports).items():
        (amount, currency), p = next(iter(found)), first.get(tx_id)
        if len(found) == 1 and amount is not None and p:
            cash[exports["owner"].get(p.sub_id), p.tx_date.replace(day=1), currency][p.status == "Refunded"] += amount
    assert rows(jobs.customer_cash_by_month(spark, exports["folder"])) == {(*k, *v) for k, v in cash.items()}


def test_price_audit(spark, exports):
    versions, charged, expected = sequential_history(exports["changes"]), charges_by_id(exports), set()
    for p in exports["t"]:
        if p.status != "Success" or p.tx_date is None:
            continue
        known = charged.get(trimmed(p.tx_id), ())
        amount, currency = next(iter(known)) if len(known) == 1 else (None, None)
        past = [state for state, at in versions.get(p.sub_id, ()) if at.date() <= p.tx_date]
        price, price_currency = past[-1][4:6] if past else (None, None)
        finding = (
            "no_charge" if amount is None else "no_price" if price is None else "currency" if currency != price_currency else "amount" if amount != price else None
        )
        if finding:
            expected.add((p.sub_id, p.tx_date, p.tx_id, finding, amount, currency, price, price_currency))
    assert {r[3] for r in expected} == {"no_charge", "no_price", "currency", "amount"}
    assert rows(jobs.billing_price_audit(spark, exports["folder"])) == expected


def test_reconciliation(spark, exports):
    charged = charges_by_id(exports)
    delivered, kept = {trimmed(p.tx_id) for p in exports["raw_t"]}, defaultdict(set)
    for p in exports["t"]:
        kept[trimmed(p.tx_id)].add(p.status)
    expected = set()
    for tx_id in (charged.keys() | kept.keys()) - {None}:
        known, moved = charged.get(tx_id, ()), kept.get(tx_id, set()) & set(charges.MOVES_MONEY)
        amount, currency = next(iter(known)) if len(known) == 1 else (None, None)
        finding = (
            "conflicting_charges" if len(known) > 1
            else "unknown_payment" if known and tx_id not in delivered
            else "duplicate_dropped" if known and tx_id not in kept
            else "wrong_status" if known and not moved
            else "no_charge" if moved and amount is None
            else None
        )
        if finding:
            expected.add((tx_id, finding, amount, currency))
    assert rows(jobs.payment_charge_reconciliation(spark, exports["folder"])) == expected


def test_an_id_shared_by_payments_is_charged_once(spark):
    paid = [("X1", "s1", "2024-02-01", "Success"), (" X1", "s1", "2024-03-01", "Success"), ("X2", "s1", "2024-03-02", "Refunded")]
    t = cleaning.dedup_transactions(spark.createDataFrame(paid, RAW_TRANSACTIONS))
    s = spark.createDataFrame([("s1", "c1")], "sub_id string, customer_id string")
    charged = spark.createDataFrame([("X1 ", "5", "EUR"), ("X2", "2", "EUR"), ("X2", "2.00", " EUR")], RAW_CHARGES)
    assert rows(charges.customer_cash_by_month(s, t, charged)) == {
        ("c1", dt.date(2024, 2, 1), "EUR", Decimal(5), Decimal(0)),
        ("c1", dt.date(2024, 3, 1), "EUR", Decimal(0), Decimal(2)),
    }
