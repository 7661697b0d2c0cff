"""One rule at a time: duplicates, issues, the mart, MRR, lifetime value and the QA report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from scenario import AS_OF, LATER, faulty_raw, sound_warehouse

from ledgerline.operators import checks, cleaning, lifetime, quality, revenue
from ledgerline.plans.jobs import Warehouse
from ledgerline.schemas import RAW_TRANSACTIONS
from ledgerline.sources.raw import raw_from_rows

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def wh(spark):
    return sound_warehouse(spark)


@pytest.mark.parametrize(
    "ids,numeric,lexical",
    [(["n10", "n9"], "n9", "n10"), (["7b", "7a"], "7a", "7a"), (["none", "n3"], "n3", "n3"), ([None, "z"], "z", "z"), (["x1_02", "x99"], "x99", "x1_02")],
)
def test_which_duplicate_stays(spark, ids, numeric, lexical):
    raw = spark.createDataFrame([(i, "s", "2024-01-01", "Success") for i in ids], RAW_TRANSACTIONS)
    assert [r.tx_id for r in cleaning.dedup_transactions(raw).collect()] == [numeric]
    assert [r.tx_id for r in cleaning.dedup_transactions_lexical(raw).collect()] == [lexical]


def test_sound_records_have_no_issues(wh):
    assert quality.dq_issues(wh.customers, wh.subscriptions, wh.transactions).count() == 0


def test_each_fault_is_one_issue(spark):
    wh = Warehouse(faulty_raw(spark))
    assert {tuple(r) for r in quality.dq_issues(wh.customers, wh.subscriptions, wh.transactions).collect()} == {
        ("subscription_end_before_start", "ends_early", None, None, "end_date 2024-04-30 < start_date 2024-05-02"),
        ("subscription_missing_customer", "nobodys", "k9", None, "customer_id not in customers"),
        ("tx_missing_subscription", "zz", None, "unknown", "sub_id not in subscriptions"),
        ("tx_outside_subscription_period", "m1", None, "late", "tx_date 2024-02-10 outside sub period"),
    }


def test_mart(wh):
    days = {AS_OF: (100, 66), LATER: (394, 360)}
    for as_of, (m2, y2) in days.items():
        assert {(r[0], *tuple(r)[3:]) for r in wh.mart(as_of).collect()} == {("m1", 91, 2), ("m2", m2, 2), ("y1", 365, 1), ("y2", y2, 1)}


def test_mrr(wh):
    found = {r.month_start.isoformat()[:7]: r.mrr for r in revenue.mrr_by_month(wh.subscriptions, AS_OF).collect()}
    running = {"2023-11": 60, "2023-12": 60, "2024-01": 60, "2024-02": 155, "2024-03": 195, "2024-04": 195, "2024-05": 195}
    paid_ahead = {f"2024-{m:02d}": 20 for m in range(6, 13)} | {"2025-01": 20}
    assert found == running | paid_ahead


def test_mrr_equals_sum_over_expanded_months(wh):
    summed = {}
    for r in revenue.subscription_months(wh.subscriptions, LATER).collect():
        summed[r.month_start] = summed.get(r.month_start, 0) + (r.amount / 12 if r.plan_type == "Annual" else r.amount)
    assert {r.month_start: r.mrr for r in revenue.mrr_by_month(wh.subscriptions, LATER).collect()} == summed


def test_lifetime_value(wh):
    def values(basis):
        out = {}
        for r in wh.ltv(AS_OF, basis).orderBy("month_start").collect():
            out.setdefault(r.customer_id, []).append(r.cumulative_ltv)
        return out

    own = [60, 120, 120, 195, 270, 270, 270]
    assert values(lifetime.CASH) == {"k1": own, "k2": [0, 240, 240, 240, 240], "k3": [0, 1200, 1200]}
    assert values(lifetime.AMORTIZED) == {"k1": own, "k2": [0, 20, 20, 20, 20], "k3": [0, 100, 100]}


def qa_report(spark, *more_subscriptions):
    """The report for a summer plan called s1, which the standard checks ask about, and one fault of each kind."""
    raw = raw_from_rows(
        spark,
        [("q", "Quay Rowing", "Malta", "2024-05-30")],
        [("s1", "q", "Annual", "2024-06-01", "2024-08-31", "1200"), ("x", "q", "Monthly", "2024-05-02", "2024-04-30", "5"), ("y", "?", "Monthly", "2024-05-01", "2024-05-31", "5"), *more_subscriptions],
        [("1", "s1", "2024-06-01", "Success"), ("2", "s1", "2024-06-02", "Refunded"), ("3", "s1", "2024-09-01", "Success"), ("4", "?", "2024-09-01", "Failed")],
    )
    return {r.check_name: (r.status, r.details) for r in checks.qa_report(Warehouse(raw).standard_checks("2024-12-01")).collect()}


def test_qa_report_passes(spark):
    issues = "subscription_end_before_start,subscription_missing_customer,tx_missing_subscription,tx_outside_subscription_period"
    assert qa_report(spark) == {
        "no_duplicates_tx_clean": ("PASS", "0 duplicate (sub_id,tx_date,status) groups"),
        "dq_issues_all_four_types": ("PASS", issues),
        "dm_one_row_per_sub_id": ("PASS", "rows=3 distinct_sub_id=3"),
        "mrr_s1_annual_100_per_month": ("PASS", "months with mrr=100: 3"),
        "s1_total_success_excludes_failed_refunded": ("PASS", "s1 total_successful_payments=1"),
        "cumulative_ltv_non_decreasing": ("PASS", "OK"),
        "OVERALL": ("PASS", "6 of 6 checks passed"),
    }


def test_qa_report_fails_when_total_mrr_differs(spark):
    report = qa_report(spark, ("z", "q", "Monthly", "2024-06-05", "2024-08-05", "1"))
    assert report["mrr_s1_annual_100_per_month"] == ("FAIL", "months with mrr=100: 0")
    assert report["OVERALL"] == ("FAIL", "5 of 6 checks passed")


def test_one_subscriptions_mrr(wh):
    for sub_id, value, status in (("y2", 100, "PASS"), ("y2", 99, "FAIL"), ("absent", 100, "FAIL")):
        (row,) = checks.qa_subscription_mrr(wh.subscriptions, AS_OF, sub_id, value).collect()
        assert row.status == status


def test_checks_of_an_empty_warehouse(spark):
    report = {r.check_name: (r.status, r.details) for r in checks.qa_report(Warehouse(raw_from_rows(spark)).standard_checks(AS_OF)).collect()}
    assert report == {
        "no_duplicates_tx_clean": ("PASS", "0 duplicate (sub_id,tx_date,status) groups"),
        "dq_issues_all_four_types": ("FAIL", "none"),
        "dm_one_row_per_sub_id": ("PASS", "rows=0 distinct_sub_id=0"),
        "mrr_s1_annual_100_per_month": ("FAIL", "months with mrr=100: 0"),
        "s1_total_success_excludes_failed_refunded": ("FAIL", None),
        "cumulative_ltv_non_decreasing": ("PASS", "decrease found"),
        "OVERALL": ("FAIL", "3 of 6 checks passed"),
    }


def test_money_is_divided_once(wh):
    twelve = revenue.mrr_by_month(wh.subscriptions.where("sub_id = 'y2'"), "2025-02-20").collect()
    assert sum(r.mrr for r in twelve) == Decimal(1200)
