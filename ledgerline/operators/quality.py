"""Data-quality rules over the cleaned tables, and the issue log built from them.

Each rule returns ``(issue_type, sub_id, customer_id, tx_id, details)``; ids a rule
does not fill are NULL. The rules remove nothing: they only describe records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.periods import month_start, timestamp_lit
from ledgerline.schemas import ISSUE_COLUMNS

END_BEFORE_START = "subscription_end_before_start"
SUBSCRIPTION_MISSING_CUSTOMER = "subscription_missing_customer"
TX_MISSING_SUBSCRIPTION = "tx_missing_subscription"
TX_OUTSIDE_PERIOD = "tx_outside_subscription_period"

# The four issue types, in binary order.
ISSUE_TYPES = (
    END_BEFORE_START,
    SUBSCRIPTION_MISSING_CUSTOMER,
    TX_MISSING_SUBSCRIPTION,
    TX_OUTSIDE_PERIOD,
)


def _no_text() -> Column:
    return F.lit(None).cast("string")


def _iso(d: str | Column) -> Column:
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM-dd")


def _issue(issue_type: str, sub_id: Column, customer_id: Column, tx_id: Column, details: Column) -> list[Column]:
    return [
        F.lit(issue_type).alias("issue_type"),
        sub_id.alias("sub_id"),
        customer_id.alias("customer_id"),
        tx_id.alias("tx_id"),
        details.alias("details"),
    ]


def dq_end_before_start(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose end date lies before their start date."""
    return subscriptions.where(F.col("end_date") < F.col("start_date")).select(
        *_issue(
            END_BEFORE_START,
            F.col("sub_id"),
            _no_text(),
            _no_text(),
            F.concat(
                F.lit("end_date "), _iso("end_date"), F.lit(" < start_date "), _iso("start_date")
            ),
        )
    )


def dq_tx_missing_subscription(transactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicated payments whose sub_id is NULL or matches no subscription exactly."""
    return transactions.join(subscriptions.select("sub_id"), "sub_id", "left_anti").select(
        *_issue(
            TX_MISSING_SUBSCRIPTION,
            F.col("sub_id"),
            _no_text(),
            F.col("tx_id"),
            F.lit("sub_id not in subscriptions"),
        )
    )


def dq_subscription_missing_customer(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscriptions whose customer_id is NULL or matches no customer exactly."""
    return subscriptions.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        *_issue(
            SUBSCRIPTION_MISSING_CUSTOMER,
            F.col("sub_id"),
            F.col("customer_id"),
            _no_text(),
            F.lit("customer_id not in customers"),
        )
    )


def outside_period(tx_date: Column, start_date: Column, end_date: Column) -> Column:
    """A dated payment before the start or after a known end (both ends inclusive)."""
    return tx_date.isNotNull() & (
        (tx_date < start_date) | (end_date.isNotNull() & (tx_date > end_date))
    )


def in_period(tx_date: Column, start_date: Column, end_date: Column) -> Column:
    """Start <= date and (open or date <= end); never true without a start date."""
    return (
        (start_date <= tx_date)
        & (end_date.isNull() | (tx_date <= end_date))
    )


def dq_tx_outside_period(transactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicated payments dated outside their subscription's period.

    Payments are joined to their subscription at payment grain; Spark's adaptive
    skew-join handling splits the partition of a subscription that holds a large
    share of all payments.
    """
    subs = subscriptions.select("sub_id", "start_date", "end_date")
    joined = transactions.where(F.col("tx_date").isNotNull()).join(subs, "sub_id")
    return joined.where(
        outside_period(F.col("tx_date"), F.col("start_date"), F.col("end_date"))
    ).select(
        *_issue(
            TX_OUTSIDE_PERIOD,
            F.col("sub_id"),
            _no_text(),
            F.col("tx_id"),
            F.concat(F.lit("tx_date "), _iso("tx_date"), F.lit(" outside sub period")),
        )
    )


def dq_issues(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """The four rules stacked, repeats kept; without the run stamp."""
    parts = [
        dq_end_before_start(subscriptions),
        dq_subscription_missing_customer(subscriptions, customers),
        dq_payment_issues(transactions, subscriptions),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def dq_issue_log(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, run_ts=None) -> DataFrame:
    """The issue log: all four rules, each row stamped with the run time."""
    return dq_issues(customers, subscriptions, transactions).select(
        *ISSUE_COLUMNS, timestamp_lit(run_ts).alias("created_at")
    )


def dq_issue_summary(issues: DataFrame) -> DataFrame:
    """Per issue type (all four, zero when none): issue rows and distinct sub_ids."""
    types = issues.sparkSession.createDataFrame([(t,) for t in ISSUE_TYPES], "issue_type string")
    counts = issues.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.count_distinct("sub_id").alias("distinct_sub_ids"),
    )
    return types.join(counts, "issue_type", "left").select(
        "issue_type",
        F.coalesce("issue_count", F.lit(0)).cast("bigint").alias("issue_count"),
        F.coalesce("distinct_sub_ids", F.lit(0)).cast("bigint").alias("distinct_sub_ids"),
    )


def classify_payments(transactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each deduplicated payment with its payment-level issue, if any.

    One left join to S classifies every payment once: an orphan (NULL or unknown
    sub_id) or, when matched, dated outside its period. Adds ``issue_type`` and
    ``details`` (both NULL for a clean payment) to the payment's own columns.
    """
    subs = subscriptions.select(
        "sub_id", F.col("start_date").alias("_start"), F.col("end_date").alias("_end"), F.lit(True).alias("_known")
    )
    joined = transactions.join(subs, "sub_id", "left")
    outside = outside_period(F.col("tx_date"), F.col("_start"), F.col("_end"))
    issue_type = F.when(F.col("_known").isNull(), F.lit(TX_MISSING_SUBSCRIPTION)).when(
        outside, F.lit(TX_OUTSIDE_PERIOD)
    )
    details = F.when(F.col("_known").isNull(), F.lit("sub_id not in subscriptions")).when(
        outside, F.concat(F.lit("tx_date "), _iso("tx_date"), F.lit(" outside sub period"))
    )
    return joined.select(
        *transactions.columns, issue_type.alias("issue_type"), details.alias("details")
    )


def dq_payment_issues(transactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Both payment rules in one pass over the payments."""
    found = classify_payments(transactions, subscriptions).where(F.col("issue_type").isNotNull())
    return found.select("issue_type", "sub_id", _no_text().alias("customer_id"), "tx_id", "details")


def dq_issues_by_month(transactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Payment-level issues counted per payment month and issue type.

    A payment is either an orphan or matched, so one left join classifies every
    payment once. Payments with no date form the NULL month.
    """
    return (
        classify_payments(transactions, subscriptions)
        .where(F.col("issue_type").isNotNull())
        .groupBy(month_start("tx_date").alias("month_start"), "issue_type")
        .agg(F.count(F.lit(1)).alias("issue_count"))
    )


def dq_case_mismatch_references(
    customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """References that match no key exactly but would if letter case were ignored.

    Each side's keys are first reduced to one row per lower-cased key (keeping the
    smallest original), so the lookup join is one-to-one.
    """

    def folded(keys: DataFrame, key: str) -> DataFrame:
        return keys.groupBy(F.lower(key).alias("_folded")).agg(F.min(key).alias("matched_key"))

    subs_ref = (
        subscriptions.where(F.col("customer_id").isNotNull())
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .join(folded(customers, "customer_id"), F.lower(F.col("customer_id")) == F.col("_folded"))
        .select(
            F.lit("subscriptions").alias("table_name"),
            F.col("sub_id").alias("row_key"),
            F.col("customer_id").alias("reference"),
            "matched_key",
        )
    )
    tx_ref = (
        transactions.where(F.col("sub_id").isNotNull())
        .join(subscriptions.select("sub_id"), "sub_id", "left_anti")
        .join(folded(subscriptions, "sub_id"), F.lower(F.col("sub_id")) == F.col("_folded"))
        .select(
            F.lit("transactions_clean").alias("table_name"),
            F.col("tx_id").alias("row_key"),
            F.col("sub_id").alias("reference"),
            "matched_key",
        )
    )
    return subs_ref.unionByName(tx_ref)
