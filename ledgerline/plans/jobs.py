"""Job entry points: each report as a function of (spark, export folder).

Every job reads the raw CRM exports of one export folder (``raw_customers``,
``raw_subscriptions`` and ``raw_transactions`` as Parquet), cleans them and returns
its report as a lazy DataFrame. Reports that depend on a reporting date or a run time
use ``as_of`` and ``run_ts``; by default these are the cut-off of the exports,
``EXPORT_AS_OF`` at midnight UTC, so a report is reproducible rather than tied to the
day it runs. Pass other values to report on another day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    accounts,
    analytics,
    arrival,
    charges,
    checks,
    cleaning,
    companies,
    history,
    lifetime,
    mart,
    overlaps,
    payments,
    profile,
    quality,
    receivables,
    repairs,
    revenue,
    violations,
)
from ledgerline.plans import warehouse
from ledgerline.plans.storage import materialize, new_run_dir
from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.sources.raw import RawTables, load_export, load_raw, raw_row_counts

# Reporting date of the CRM exports: the day they were cut.
EXPORT_AS_OF = dt.date(2026, 6, 30)
# Run time stamped on issue logs written for those exports.
EXPORT_RUN_TS = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)


class Warehouse:
    """The cleaned tables C, S and T of one set of raw exports, built lazily; ``payments`` is T without ids."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.customers = cleaning.clean_customers(raw.customers)
        self.subscriptions = cleaning.clean_subscriptions(raw.subscriptions)
        self.transactions = cleaning.dedup_transactions(raw.transactions)
        self.payments = cleaning.payment_groups(raw.transactions)

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(load_raw(spark, source_dir))

    def materialized(self) -> "Warehouse":
        """The same tables written once as Parquet to the shared work folder and read back.

        Reports that read C, S and T many times (the QA report, customer 360) use
        this so the cleaning and deduplication run once instead of once per use.
        """
        out = Warehouse.__new__(Warehouse)
        out.raw = self.raw
        out.customers = materialize(self.customers, "customers")
        out.subscriptions = materialize(self.subscriptions, "subscriptions")
        out.transactions = materialize(self.transactions, "transactions_clean")
        out.payments = out.transactions.select(*cleaning.TX_GROUP)
        return out

    def issue_log(self, run_ts=EXPORT_RUN_TS) -> DataFrame:
        return quality.dq_issue_log(self.customers, self.subscriptions, self.transactions, run_ts)

    def mart(self, as_of=EXPORT_AS_OF) -> DataFrame:
        return mart.sales_performance_mart(self.customers, self.subscriptions, self.payments, as_of)

    def ltv(self, as_of=EXPORT_AS_OF, basis=lifetime.CASH) -> DataFrame:
        return lifetime.cumulative_ltv(self.customers, self.subscriptions, self.payments, as_of, basis)

    def ltv_snapshot(self, as_of=EXPORT_AS_OF) -> DataFrame:
        return lifetime.customer_ltv_snapshot(self.customers, self.subscriptions, self.payments, as_of)

    def standard_checks(self, as_of=EXPORT_AS_OF, run_ts=EXPORT_RUN_TS) -> list[DataFrame]:
        return standard_checks(
            self.subscriptions, self.transactions, self.issue_log(run_ts), self.mart(as_of),
            self.ltv(as_of, lifetime.AMORTIZED), as_of,
        )


def standard_checks(subscriptions, transactions, issues, mart_df, ltv_amortized, as_of=EXPORT_AS_OF) -> list[DataFrame]:
    """The six standard QA checks, in report order."""
    return [
        checks.qa_no_duplicate_groups(transactions),
        checks.qa_issue_types_present(issues),
        checks.qa_one_row_per_subscription(mart_df),
        checks.qa_mrr_value_present(revenue.mrr_by_month(subscriptions, as_of)),
        checks.qa_payment_count(mart_df),
        checks.qa_ltv_non_decreasing(ltv_amortized),
    ]


# Loading and cleaning -------------------------------------------------------------


def load_raw_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three raw exports, read with their declared schemas."""
    return raw_row_counts(load_raw(spark, source_dir))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_customers(load_raw(spark, source_dir).customers)


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_subscriptions(load_raw(spark, source_dir).subscriptions)


def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_transactions(load_raw(spark, source_dir).transactions)


def dedup_transactions_lexical(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_transactions_lexical(load_raw(spark, source_dir).transactions)


def dedup_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_dropped_rows(load_raw(spark, source_dir).transactions)


def dedup_ordering_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_ordering_diff(load_raw(spark, source_dir).transactions)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return violations.key_violations(w.raw, w.transactions)


def cast_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return violations.cast_violations(load_raw(spark, source_dir))


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return violations.quarantine_rows(load_raw(spark, source_dir))


def ordered_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.ordered_listing(Warehouse.load(spark, source_dir).transactions)


# Data quality ---------------------------------------------------------------------


def dq_end_before_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_end_before_start(Warehouse.load(spark, source_dir).subscriptions)


def dq_tx_missing_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return quality.dq_tx_missing_subscription(w.transactions, w.subscriptions)


def dq_subscription_missing_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return quality.dq_subscription_missing_customer(w.subscriptions, w.customers)


def dq_tx_outside_period(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return quality.dq_tx_outside_period(w.transactions, w.subscriptions)


def dq_issue_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse.load(spark, source_dir).issue_log()


def dq_issue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_issue_summary(Warehouse.load(spark, source_dir).issue_log())


def dq_issues_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return quality.dq_issues_by_month(w.transactions, w.subscriptions)


def dq_case_mismatch_references(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return quality.dq_case_mismatch_references(w.customers, w.subscriptions, w.transactions)


# Reporting ------------------------------------------------------------------------


def sales_performance_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse.load(spark, source_dir).mart()


def mart_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.mart_by_country(Warehouse.load(spark, source_dir).mart())


def subscription_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.subscription_months(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def mrr_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.mrr_by_month(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def mrr_by_plan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.mrr_by_plan_type(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def mrr_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return revenue.mrr_by_country(w.subscriptions, w.customers, EXPORT_AS_OF)


def mrr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.mrr_movements(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def mrr_vs_collected(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return revenue.mrr_vs_collected(w.subscriptions, w.payments, EXPORT_AS_OF)


def deferred_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return revenue.deferred_revenue_by_month(w.subscriptions, w.payments)


def active_subscriptions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.active_subscriptions_by_month(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def customer_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.customer_movements(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.revenue_concentration(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def customer_churn_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.customer_churn_by_month(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def net_revenue_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return accounts.net_revenue_retention_by_cohort(w.customers, w.subscriptions, EXPORT_AS_OF)


def subscription_status_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.subscription_status_snapshot(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def customer_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime.customer_months(Warehouse.load(spark, source_dir).customers, EXPORT_AS_OF)


def monthly_spend_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return lifetime.monthly_spend_cash(w.customers, w.subscriptions, w.payments)


def monthly_spend_amortized(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return lifetime.monthly_spend_amortized(w.customers, w.subscriptions, w.payments)


def cumulative_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse.load(spark, source_dir).ltv()


def cumulative_ltv_amortized(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse.load(spark, source_dir).ltv(basis=lifetime.AMORTIZED)


def customer_ltv_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse.load(spark, source_dir).ltv_snapshot()


def top_customers_by_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime.top_customers_by_ltv(Warehouse.load(spark, source_dir).ltv_snapshot())


def ltv_by_signup_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    series = lifetime.ltv_series(w.customers, w.subscriptions, w.payments, EXPORT_AS_OF)
    return lifetime.ltv_by_signup_cohort(series)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return lifetime.cohort_retention(w.customers, w.subscriptions, w.payments, EXPORT_AS_OF)


def customer_subscription_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    status = revenue.subscription_status_snapshot(w.subscriptions, EXPORT_AS_OF)
    return mart.customer_subscription_summary(w.customers, status, w.subscriptions)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir).materialized()
    return mart.customer_360(w.customers, w.subscriptions, w.mart(), w.ltv_snapshot(), w.issue_log())


def subscription_payment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return mart.subscription_payment_profile(w.subscriptions, w.payments)


def payment_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_status_by_month(Warehouse.load(spark, source_dir).payments)


def payment_retry_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_retry_outcomes(Warehouse.load(spark, source_dir).payments)


def subscription_missed_months(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return payments.subscription_missed_months(w.subscriptions, w.payments, EXPORT_AS_OF)


# Checks ---------------------------------------------------------------------------


def qa_no_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_no_duplicate_groups(Warehouse.load(spark, source_dir).transactions)


def qa_issue_types_present(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_issue_types_present(Warehouse.load(spark, source_dir).issue_log())


def qa_one_row_per_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_one_row_per_subscription(Warehouse.load(spark, source_dir).mart())


def qa_mrr_value_present(spark: SparkSession, source_dir: str) -> DataFrame:
    subs = Warehouse.load(spark, source_dir).subscriptions
    return checks.qa_mrr_value_present(revenue.mrr_by_month(subs, EXPORT_AS_OF))


def qa_payment_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_payment_count(Warehouse.load(spark, source_dir).mart())


def qa_ltv_non_decreasing(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_ltv_non_decreasing(Warehouse.load(spark, source_dir).ltv(basis=lifetime.AMORTIZED))


def qa_subscription_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_subscription_mrr(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def qa_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.qa_report(Warehouse.load(spark, source_dir).materialized().standard_checks())


# Versions, charges and accounts -----------------------------------------------------


def subscription_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every subscription; change records that can't be placed go to a quarantine table."""
    changes = load_export(spark, source_dir, "raw_subscription_changes")
    layout = _layout(spark, "dwh_history")
    warehouse.replace_table(spark, layout, "unusable_subscription_changes", history.unusable_changes(changes))
    return history.subscription_history(changes)


def price_change_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.price_change_outcomes(load_export(spark, source_dir, "raw_subscription_changes"), EXPORT_AS_OF)


def customer_cash_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return charges.customer_cash_by_month(w.subscriptions, w.transactions, load_export(spark, source_dir, "raw_charges"))


def billing_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    changes, charged = (load_export(spark, source_dir, name) for name in ("raw_subscription_changes", "raw_charges"))
    return charges.billing_price_audit(Warehouse.load(spark, source_dir).transactions, changes, charged)


def payment_charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return charges.payment_charge_reconciliation(w.raw.transactions, w.transactions, load_export(spark, source_dir, "raw_charges"))


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return receivables.receivables_aging(w.subscriptions, w.payments, EXPORT_AS_OF)


def subscription_overlap_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlaps.subscription_overlap_conflicts(Warehouse.load(spark, source_dir).subscriptions)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return accounts.customer_rfm_scores(w.customers, w.subscriptions, w.payments)


def duplicate_company_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return companies.duplicate_company_accounts(Warehouse.load(spark, source_dir).customers)


def orphan_reference_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return repairs.orphan_reference_repairs(w.customers, w.subscriptions, w.payments, w.raw.customers, w.raw.subscriptions)


def raw_export_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of all five exports, as delivered."""
    return profile.profile_tables({name: load_export(spark, source_dir, name) for name in RAW_SCHEMAS})


# Analytics ------------------------------------------------------------------------


def approx_paying_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return analytics.approx_paying_customers_by_month(w.subscriptions, w.payments)


def approx_amount_quantiles_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles_by_plan(Warehouse.load(spark, source_dir).subscriptions)


def approx_ltv_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    return analytics.approx_ltv_quantiles_by_country(w.ltv_snapshot(), w.customers)


def approx_top_subscriptions_by_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_subscriptions_by_payments(load_raw(spark, source_dir).transactions)


def renewal_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.renewal_chains(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def mrr_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.mrr_forecast(Warehouse.load(spark, source_dir).subscriptions, EXPORT_AS_OF)


def churn_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Warehouse.load(spark, source_dir)
    scores, _model = analytics.churn_risk_scores(w.subscriptions, w.transactions, EXPORT_AS_OF)
    return scores


def stream_late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments stored more than 30 days behind the newest payment date before them."""
    raw = load_raw(spark, source_dir).transactions
    return arrival.late_arrivals(arrival.with_stored_position(raw))


# Warehouse ------------------------------------------------------------------------

WAREHOUSE_SCHEMA = "dwh"


def _layout(spark: SparkSession, schema: str = WAREHOUSE_SCHEMA) -> warehouse.Layout:
    return warehouse.Layout.default(spark, schema)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated refresh; raises WarehouseValidationError on exports with bad keys or values."""
    raw = load_raw(spark, source_dir)
    return warehouse.refresh_warehouse(spark, raw, _layout(spark), EXPORT_AS_OF, EXPORT_RUN_TS).row_counts


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop-and-recreate load; raises WarehouseValidationError before dropping on bad exports."""
    raw = load_raw(spark, source_dir)
    return warehouse.rebuild_warehouse(spark, raw, _layout(spark), EXPORT_AS_OF, EXPORT_RUN_TS).row_counts


def warehouse_refresh_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    return warehouse.refresh_with_quarantine(spark, raw, _layout(spark), EXPORT_AS_OF, EXPORT_RUN_TS).row_counts


def warehouse_qa_run(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _layout(spark)
    warehouse.refresh_with_quarantine(spark, load_raw(spark, source_dir), layout, EXPORT_AS_OF, EXPORT_RUN_TS)
    return warehouse.qa_from_tables(spark, layout, EXPORT_AS_OF)


def publish_mart_view(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = _layout(spark)
    warehouse.refresh_with_quarantine(spark, load_raw(spark, source_dir), layout, EXPORT_AS_OF, EXPORT_RUN_TS)
    return warehouse.publish_mart_view(spark, layout, EXPORT_AS_OF)


def write_clustered_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.write_clustered(
        spark, load_raw(spark, source_dir), _layout(spark, "dwh_clustered"), run_ts=EXPORT_RUN_TS
    )


#: Nightly refreshes before the exports' cut-off, the last of them at the cut-off itself.
NIGHTLY_RUNS = tuple(EXPORT_RUN_TS - dt.timedelta(days=days) for days in (2, 1, 0))


def warehouse_run_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three nightly refreshes into a warehouse of their own, then a clean-up: the runs that stay readable."""
    layout = warehouse.Layout(f"dwh_nightly_{uuid.uuid4().hex[:8]}", new_run_dir(spark, "nightly_warehouse"))
    raw = load_raw(spark, source_dir)
    for run_ts in NIGHTLY_RUNS:
        warehouse.refresh_with_quarantine(spark, raw, layout, run_ts.date(), run_ts)
    warehouse.clean_up_runs(spark, layout, grace=dt.timedelta(days=1), now=NIGHTLY_RUNS[-1])
    return warehouse.run_row_counts(spark, layout)


HISTORY_RUNS = (
    dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc),
)


def dq_issue_history_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue logs of two daily runs, the second one repeated, kept as one slice per run."""
    layout = _layout(spark, "dwh_history")
    w = Warehouse.load(spark, source_dir).materialized()
    for run_ts in HISTORY_RUNS:
        warehouse.append_issue_history(spark, layout, w.issue_log(run_ts), run_ts)
    return warehouse.read_issue_history(spark, layout)
