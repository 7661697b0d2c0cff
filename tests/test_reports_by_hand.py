"""Reports over small made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from scenario import AS_OF, LATER, faulty_raw, sound_warehouse

from ledgerline.operators import accounts, lifetime, mart, payments, quality, revenue
from ledgerline.plans.jobs import Warehouse
from ledgerline.sources.raw import raw_from_rows

SUBSCRIPTIONS = "sub_id string, customer_id string, plan_type string, start_date date, end_date date, amount decimal(12,2)"
CUSTOMERS = "customer_id string, company_name string, country string, signup_date date"


def day(text):
    return text and dt.date.fromisoformat(text)


def month(text):
    return day(f"{text}-01")


def subscriptions(spark, *rows):
    typed = [(s, c, plan, day(a), day(b), None if x is None else Decimal(x)) for s, c, plan, a, b, x in rows]
    return spark.createDataFrame(typed, SUBSCRIPTIONS)


def rows(frame):
    return {tuple(r) for r in frame.collect()}


@pytest.fixture(scope="module")
def wh(spark):
    return sound_warehouse(spark)


def test_mrr_by_plan_type_and_country(wh):
    march = month("2024-03")
    plans = rows(revenue.mrr_by_plan_type(wh.subscriptions, AS_OF).where(f"month_start = '{march}'"))
    assert plans == {(march, "Annual", 120), (march, "Monthly", 75)}
    countries = rows(revenue.mrr_by_country(wh.subscriptions, wh.customers, AS_OF).where(f"month_start = '{march}'"))
    assert countries == {(march, "Norway", 175), (march, "Chile", 20)}


def test_mrr_movements(wh):
    found = {r.month_start: (r.mrr, r.new_mrr, r.churned_mrr) for r in revenue.mrr_movements(wh.subscriptions, LATER).collect()}
    assert len(found) == 17  # November 2023 to March 2025, without gaps
    assert {m: v for m, v in found.items() if v[1] or v[2]} == {
        month("2023-11"): (60, 60, 0),
        month("2024-02"): (155, 95, 0),
        month("2024-03"): (195, 100, 60),
        month("2025-02"): (175, 0, 20),
    }


def test_customer_movements(wh):
    found = {r[0]: tuple(r)[1:] for r in revenue.customer_movements(wh.subscriptions, LATER).collect()}
    assert {m: v for m, v in found.items() if any(v[1:])} == {
        month("2023-11"): (1, 1, 0, 0),
        month("2024-02"): (2, 1, 0, 0),
        month("2024-03"): (3, 1, 0, 0),
        month("2025-02"): (2, 0, 0, 1),
    }


def test_mrr_next_to_cash(wh):
    found = {r.month_start: (r.mrr, r.collected) for r in revenue.mrr_vs_collected(wh.subscriptions, wh.payments, AS_OF).collect()}
    assert found[month("2024-02")] == (155, 315) and found[month("2024-04")] == (195, 1200) and found[month("2024-01")] == (60, None)


def test_deferred_revenue(wh):
    found = {r[0]: tuple(r[1:]) for r in revenue.deferred_revenue_by_month(wh.subscriptions, wh.payments).collect()}
    assert found[month("2023-12")] == (60, 60, 0)
    assert found[month("2024-02")] == (315, 95, 220)
    assert found[month("2024-03")] == (75, 95, 200)
    assert found[month("2024-04")] == (1200, 120, 1280)
    assert found[month("2025-01")] == (0, 120, 200)
    assert max(found) == month("2025-03") and found[month("2025-03")] == (0, 100, 0)


def test_activity_and_states(wh):
    active = {r[0]: tuple(r[1:]) for r in revenue.active_subscriptions_by_month(wh.subscriptions, AS_OF).collect()}
    assert (active[month("2024-01")], active[month("2024-02")], active[month("2024-03")]) == ((1, 1), (3, 2), (3, 3))
    states = {r.sub_id: r.state for r in revenue.subscription_status_snapshot(wh.subscriptions, "2024-03-01").collect()}
    assert states == {"m1": "ended", "m2": "active", "y1": "active", "y2": "future"}


def test_payment_reports(wh):
    assert rows(payments.payment_status_by_month(wh.payments)) == {
        (month("2023-11"), "Success", 1),
        (month("2023-12"), "Failed", 1),
        (month("2023-12"), "Success", 1),
        (month("2024-02"), "Success", 2),
        (month("2024-03"), "Failed", 1),
        (month("2024-03"), "Refunded", 1),
        (month("2024-03"), "Success", 1),
        (month("2024-04"), "Success", 1),
    }
    # One charge was paid three days later, the other after more than a month.
    assert rows(payments.payment_retry_outcomes(wh.payments)) == {(month("2023-12"), 1, 1), (month("2024-03"), 1, 0)}
    missed = rows(payments.subscription_missed_months(wh.subscriptions, wh.payments, AS_OF))
    assert missed == {("m1", month("2024-01")), ("m1", month("2024-02")), ("m2", month("2024-04")), ("m2", month("2024-05"))}


def test_issue_reports(spark):
    faulty = Warehouse(faulty_raw(spark))
    assert rows(quality.dq_issues_by_month(faulty.transactions, faulty.subscriptions)) == {
        (month("2024-05"), "tx_missing_subscription", 1), (month("2024-02"), "tx_outside_subscription_period", 1),
    }
    assert {r[1] for r in rows(quality.dq_issue_summary(faulty.issue_log()))} == {1}


def test_cohort_retention(wh):
    found = lifetime.cohort_retention(wh.customers, wh.subscriptions, wh.payments, AS_OF).collect()
    assert len(found) == 7 + 5 + 3 and {r.cohort_customers for r in found} == {1}
    paying = {(r.cohort_month, r.months_since_signup) for r in found if r.paying_customers}
    assert paying == {(month("2023-11"), n) for n in (0, 1, 3, 4)} | {(month("2024-01"), 1), (month("2024-03"), 1)}


def test_lifetime_by_cohort_and_rank(wh):
    found = {(r[0], r[1]): r for r in lifetime.ltv_by_signup_cohort(lifetime.ltv_series(wh.customers, wh.subscriptions, wh.payments, AS_OF)).collect()}
    assert len(found) == 15 and 270 in tuple(found[month("2023-11"), 6]) and 1200 in tuple(found[month("2024-03"), 1])
    assert [r.customer_id for r in lifetime.top_customers_by_ltv(wh.ltv_snapshot(AS_OF), 2).orderBy("cumulative_ltv").collect()] == ["k1", "k3"]


def test_customer_subscription_summary(wh):
    status = revenue.subscription_status_snapshot(wh.subscriptions, AS_OF)
    assert rows(mart.customer_subscription_summary(wh.customers, status, wh.subscriptions)) == {
        ("k1", 2, 1, day("2023-11-10"), day("2024-02-09")),
        ("k2", 1, 1, day("2024-02-01"), day("2025-01-31")),
        ("k3", 1, 1, day("2024-03-15"), None),
    }


def test_country_and_customer_rollups(spark):
    faulty = Warehouse(faulty_raw(spark))
    table = faulty.mart(AS_OF)
    assert rows(mart.mart_by_country(table)) == {("Norway", 4, 5, (91 + 100 + 66 - 2) / 4), ("Chile", 1, 1, 365.0), (None, 1, 0, 30.0)}
    found = {r.customer_id: r.asDict() for r in mart.customer_360(faulty.customers, faulty.subscriptions, table, faulty.ltv_snapshot(AS_OF), faulty.issue_log()).collect()}
    # k1 has three subscriptions with four payments in their periods and one after; two issues name them.
    assert found.keys() == {"k1", "k2", "k3"} and {3, 4, 330, 2} <= set(found["k1"].values()) and {1, 240, 0} <= set(found["k2"].values())


def test_references_in_another_case(spark):
    raw = raw_from_rows(
        spark, [("K1", "A", "X", "2024-01-01")], [("s1", "k1", "Monthly", "2024-01-01", None, "5"), ("s2", "K1", "Monthly", "2024-01-01", None, "5")], [("p", "S1", "2024-01-01", "Success"), ("q", "S9", "2024-01-01", "Success")]
    )
    w = Warehouse(raw)
    found = rows(quality.dq_case_mismatch_references(w.customers, w.subscriptions, w.transactions))
    assert len(found) == 2 and {("k1", "K1"), ("S1", "s1")} == {tuple(v for v in r if v in ("k1", "K1", "S1", "s1"))[-2:] for r in found}


def test_revenue_concentration(spark):
    some = [(f"s{n}", f"c{n}", "Monthly", "2025-01-05", "2025-01-20", str(n)) for n in range(1, 22)]
    free = [("f1", "c1", "Annual", "2025-03-01", None, "0"), ("f2", None, "Monthly", "2025-03-01", None, "9"), ("f3", "c2", "Monthly", "2025-03-01", None, None)]
    found = {r[0]: tuple(r[1:]) for r in accounts.revenue_concentration(subscriptions(spark, *some, *free), "2025-03-09").collect()}
    assert found.keys() == {month("2025-01"), month("2025-03")}
    assert found[month("2025-01")] == (21, 231, pytest.approx(21 / 231), pytest.approx(41 / 231), pytest.approx(60 / 231))
    assert found[month("2025-03")] == (1, 0, None, None, None)


def test_customer_churn(spark, wh):
    assert rows(accounts.customer_churn_by_month(wh.subscriptions, LATER)) == {(month("2025-01"), 1, 20)}
    assert rows(accounts.customer_churn_by_month(wh.subscriptions, AS_OF)) == set()
    again = subscriptions(
        spark,
        ("a", "c1", "Monthly", "2025-01-05", "2025-01-20", "10"),
        ("b", "c1", "Monthly", "2025-03-05", "2025-04-20", "20"),
        ("c", "c1", "Annual", "2025-04-05", "2025-04-06", None),
        ("d", "c2", "Monthly", "2025-01-05", None, "40"),
    )
    assert rows(accounts.customer_churn_by_month(again, "2025-04-01")) == {(month("2025-01"), 1, 10), (month("2025-04"), 1, 20)}


def test_net_revenue_retention(spark):
    customers = spark.createDataFrame([("a", "A", "X", day("2025-01-02")), ("b", "B", "X", day("2025-01-30")), ("c", "C", "X", None)], CUSTOMERS)
    subs = subscriptions(
        spark,
        ("a1", "a", "Monthly", "2025-01-05", "2025-02-10", "10"),
        ("a2", "a", "Monthly", "2025-02-05", "2025-03-10", "5"),
        ("b1", "b", "Annual", "2025-02-05", None, "120"),
        ("c1", "c", "Monthly", "2025-01-05", None, "70"),
    )
    january = month("2025-01")
    assert rows(accounts.net_revenue_retention_by_cohort(customers, subs, "2025-04-15")) == {
        (january, january, 10, 10, 0, 0, 0, 1.0),
        (january, month("2025-02"), 20, 25, 5, 0, 0, 1.25),
        (january, month("2025-03"), 20, 15, 0, 5, 0, 0.75),
        (january, month("2025-04"), 20, 10, 0, 0, 10, 0.5),
    }
