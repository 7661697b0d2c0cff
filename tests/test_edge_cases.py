"""Edge cases of cleaning, deduplication, periods, money and checks, on tiny made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import checks, cleaning, lifetime, mart, quality, revenue
from ledgerline.plans.jobs import Warehouse
from ledgerline.sources.raw import raw_from_rows

D = dt.date.fromisoformat
AS_OF = "2026-06-30"


def _sub(sub_id, start, end, amount, plan="Monthly", customer="c1"):
    return (sub_id, customer, plan, start, end, amount)


def test_numeric_and_lexical_orderings_pick_different_survivors(spark):
    raw = raw_from_rows(
        spark,
        [],
        [],
        [
            ("tx10", "s1", "2026-01-01", "Success"),
            ("tx9", "s1", "2026-01-01", "Success"),
            ("z1", "s1", "2026-01-02", "Success"),
            ("abc", "s1", "2026-01-02", "Success"),
            (None, "s1", "2026-01-03", "Success"),
            ("nodigits", "s1", "2026-01-03", "Success"),
            ("a1_02", "s1", "2026-01-04", "Success"),
            ("b0103", "s1", "2026-01-04", "Success"),
            ("x000", "s1", "2026-01-05", "Success"),
            ("y", "s1", "2026-01-05", "Success"),
        ],
    )
    numeric = {r.tx_date.day: r.tx_id for r in cleaning.dedup_transactions(raw.transactions).collect()}
    lexical = {r.tx_date.day: r.tx_id for r in cleaning.dedup_transactions_lexical(raw.transactions).collect()}
    assert numeric == {1: "tx9", 2: "z1", 3: "nodigits", 4: "a1_02", 5: "x000"}
    assert lexical == {1: "tx10", 2: "abc", 3: "nodigits", 4: "a1_02", 5: "x000"}
    diff = {r.tx_date.day: (r.numeric_tx_id, r.lexical_tx_id) for r in cleaning.dedup_ordering_diff(raw.transactions).collect()}
    assert diff == {1: ("tx9", "tx10"), 2: ("z1", "abc")}
    dropped = sorted((r.tx_id or "", r.kept_tx_id) for r in cleaning.dedup_dropped_rows(raw.transactions).collect())
    assert dropped == sorted(
        [("tx10", "tx9"), ("abc", "z1"), ("", "nodigits"), ("b0103", "a1_02"), ("y", "x000")]
    )


def test_dropped_rows_of_one_dominant_group(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_PER_ARRAY", 7)
    rows = [(f"t{i}", " s1", None, "Success") for i in range(2, 300)] + [("t1", "s1", "no date", "Success")] * 20
    raw = raw_from_rows(spark, [], [], rows + [("t5", "s2", None, "Success"), (None, None, None, None), (None, None, None, None)])
    dropped = [tuple(r) for r in cleaning.dedup_dropped_rows(raw.transactions).collect()]
    expected = [(*r, "t1") for r in rows[:-1]] + [(None,) * 5]
    assert sorted(dropped, key=str) == sorted(expected, key=str)


def test_issue_rules_on_boundaries(spark):
    raw = raw_from_rows(
        spark,
        [("c1", "A", "USA", "2025-01-01")],
        [_sub("s1", "2026-01-01", "2026-01-31", "10")],
        [
            ("t1", None, "2026-01-05", "Success"),
            ("t2", "s1", "2026-01-31", "Success"),
            ("t3", "s1", "2026-02-01", "Success"),
        ],
    )
    wh = Warehouse(raw)
    issues = {(r.issue_type, r.tx_id) for r in quality.dq_issues(wh.customers, wh.subscriptions, wh.transactions).collect()}
    assert issues == {("tx_missing_subscription", "t1"), ("tx_outside_subscription_period", "t3")}
    (row,) = wh.mart(AS_OF).collect()
    assert row.total_successful_payments == 1


def test_open_subscription_counts_payments_after_as_of(spark):
    raw = raw_from_rows(
        spark,
        [("c1", "A", "USA", "2025-01-01")],
        [_sub("s1", "2026-01-01", None, "10")],
        [("t1", "s1", "2026-09-01", "Success")],
    )
    (row,) = Warehouse(raw).mart(AS_OF).collect()
    assert row.total_successful_payments == 1
    assert row.subscription_duration_days == (D(AS_OF) - D("2026-01-01")).days


def test_annual_plan_over_13_months_and_plan_spelling(spark):
    raw = raw_from_rows(
        spark,
        [],
        [
            _sub("a", "2026-01-15", "2027-01-14", "1200", "Annual"),
            _sub("b", "2030-01-01", "2030-01-31", "1200", "annual"),
            _sub("c", "2031-01-01", "2031-01-31", "1200", None),
        ],
        [],
    )
    s = cleaning.clean_subscriptions(raw.subscriptions)
    mrr = {r.month_start: r.mrr for r in revenue.mrr_by_month(s, AS_OF).collect()}
    assert len([m for m in mrr if m.year in (2026, 2027)]) == 13
    assert all(v == Decimal("100") for m, v in mrr.items() if m.year in (2026, 2027))
    assert mrr[D("2030-01-01")] == Decimal("1200") and mrr[D("2031-01-01")] == Decimal("1200")


def test_reversed_and_null_ranges_give_no_months_and_no_error(spark):
    raw = raw_from_rows(
        spark,
        [],
        [
            _sub("r", "2026-03-10", "2026-02-01", "10"),
            _sub("n", None, None, "10"),
            _sub("f", "2026-09-01", None, "10"),
            _sub("same", "2026-03-10", "2026-03-01", "10"),
        ],
        [],
    )
    s = cleaning.clean_subscriptions(raw.subscriptions)
    months = [(r.sub_id, r.month_start) for r in revenue.subscription_months(s, AS_OF).collect()]
    assert months == [("same", D("2026-03-01"))]
    assert revenue.mrr_by_month(s, AS_OF).count() == 1


def test_twelve_annual_plans_of_100_make_exactly_100(spark):
    subs = [_sub(f"s{i}", "2026-01-01", "2026-01-31", "100", "Annual") for i in range(12)]
    raw = raw_from_rows(spark, [], subs, [])
    (row,) = revenue.mrr_by_month(cleaning.clean_subscriptions(raw.subscriptions), AS_OF).collect()
    assert row.mrr == Decimal("100.000000")
    assert str(row.mrr) == "100.000000"


def test_open_ended_sentinel_does_not_expand_for_mrr(spark):
    raw = raw_from_rows(spark, [], [_sub("s", "2026-01-01", "9999-12-31", "10")], [])
    s = cleaning.clean_subscriptions(raw.subscriptions)
    mrr = revenue.mrr_by_month(s, AS_OF)
    assert mrr.count() == (9999 - 2026) * 12 + 12
    assert mrr.agg({"month_start": "max"}).collect()[0][0] == D("9999-12-01")


def test_spend_before_signup_is_lost_and_negative_amount_fails_ltv_check(spark):
    raw = raw_from_rows(
        spark,
        [("c1", "A", "USA", "2026-03-01")],
        [_sub("s1", "2026-01-01", None, "10"), _sub("s2", "2026-01-01", None, "-50")],
        [
            ("t1", "s1", "2026-01-05", "Success"),
            ("t2", "s1", "2026-03-05", "Success"),
            ("t3", "s2", "2026-04-05", "Success"),
        ],
    )
    wh = Warehouse(raw)
    ltv = {r.month_start: r.cumulative_ltv for r in wh.ltv(AS_OF).collect()}
    assert D("2026-01-01") not in ltv
    assert ltv[D("2026-03-01")] == Decimal("10")
    assert ltv[D("2026-04-01")] == Decimal("-40")
    (row,) = checks.qa_ltv_non_decreasing(wh.ltv(AS_OF, lifetime.AMORTIZED)).collect()
    assert (row.status, row.details) == ("FAIL", "decrease found")


def test_snapshot_equals_last_ltv_month(spark):
    raw = raw_from_rows(
        spark,
        [("c1", "A", "USA", "2026-01-01"), ("c2", "B", "UK", "2027-01-01"), ("c3", "C", "UK", None)],
        [_sub("s1", "2026-01-01", None, "10", "Annual")],
        [("t1", "s1", "2026-02-05", "Success"), ("t2", "s1", "2026-08-05", "Success")],
    )
    wh = Warehouse(raw)
    snap = {r.customer_id: r.cumulative_ltv for r in wh.ltv_snapshot(AS_OF).collect()}
    assert snap == {"c1": Decimal("10")}


def test_payment_profile_counts(spark):
    raw = raw_from_rows(
        spark,
        [],
        [_sub("s1", "2026-01-01", "2026-03-31", "10"), _sub("s2", None, None, "10")],
        [
            ("t1", "s1", "2026-01-05", "Success"),
            ("t2", "s1", "2026-02-05", "Failed"),
            ("t3", "s1", "2026-04-05", "Success"),
            ("t4", "s1", "2026-02-06", "Pending"),
            ("t5", "s2", "2026-02-06", "Success"),
        ],
    )
    wh = Warehouse(raw)
    got = {tuple(r)[0]: tuple(r)[1:] for r in mart.subscription_payment_profile(wh.subscriptions, wh.transactions).collect()}
    assert got["s1"] == (1, 1, 0, 1, D("2026-01-05"), D("2026-04-05"))
    assert got["s2"] == (0, 0, 0, 1, D("2026-02-06"), D("2026-02-06"))
