"""Payment monitoring over the deduplicated payments T."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONTHLY_PLAN
from ledgerline.functions.periods import date_lit, month_series, month_start
from ledgerline.operators.lifetime import successful_payments_by_month

RETRY_WINDOW_DAYS = 7


def payment_status_by_month(transactions: DataFrame) -> DataFrame:
    """Payment attempts per payment month and status as stored (NULLs are groups)."""
    return transactions.groupBy(month_start("tx_date").alias("month_start"), "status").agg(
        F.count(F.lit(1)).alias("tx_count")
    )


def payment_retry_outcomes(transactions: DataFrame, window_days: int = RETRY_WINDOW_DAYS) -> DataFrame:
    """Failed charges per failure month and how many a success recovered within a week.

    A failure is recovered by a success of the same subscription one to
    ``window_days`` days later. Instead of a range join (which pairs every failure
    of a busy subscription with each of its successes), every failure probes its
    ``window_days`` candidate days with an equi-join on (sub_id, day): the work is a
    fixed multiple of the failures, and the keys spread by day.
    """
    failures = transactions.where(
        (F.col("status") == "Failed") & F.col("sub_id").isNotNull() & F.col("tx_date").isNotNull()
    ).select("sub_id", "tx_date")
    successes = (
        transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .select("sub_id", F.col("tx_date").alias("_day"))
    )
    probes = failures.select(
        "sub_id",
        "tx_date",
        F.explode(F.sequence(F.date_add("tx_date", 1), F.date_add("tx_date", window_days))).alias("_day"),
    )
    recovered = probes.join(successes, ["sub_id", "_day"], "left_semi").select("sub_id", "tx_date").distinct()
    flagged = failures.join(
        recovered.withColumn("_recovered", F.lit(1)), ["sub_id", "tx_date"], "left"
    )
    return flagged.groupBy(month_start("tx_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("failed"),
        F.count("_recovered").alias("recovered"),
    )


def subscription_missed_months(subscriptions: DataFrame, transactions: DataFrame, as_of=None) -> DataFrame:
    """Months, up to the as_of month, in which a Monthly subscription was running but
    received no successful payment."""
    asof_month = month_start(date_lit(as_of))
    # Months after as_of are never reported, so the series stops there: a closed
    # subscription ending in 9999 expands only up to the as_of month.
    last = F.least(month_start(F.coalesce(F.col("end_date"), date_lit(as_of))), asof_month)
    running = subscriptions.where(F.col("plan_type") == MONTHLY_PLAN).select(
        "sub_id", F.explode(month_series(month_start("start_date"), last)).alias("month_start")
    )
    paid = successful_payments_by_month(transactions).select("sub_id", "month_start")
    return running.join(paid, ["sub_id", "month_start"], "left_anti").select("sub_id", "month_start")


# Review orders of the listed tables: each key ascending, NULLs last.
LISTING_ORDERS = {
    "transactions_clean": ("sub_id", "tx_date", "tx_id"),
    "dq_issues": ("issue_type", "sub_id"),
    "dm_sales_performance": ("sub_id",),
    "mrr": ("month_start",),
    "cumulative_ltv": ("customer_id", "month_start"),
}


def ordered_listing(df: DataFrame, table: str = "transactions_clean") -> DataFrame:
    """A table sorted for review in its fixed order (see ``LISTING_ORDERS``).

    The global sort range-partitions the rows, so it runs on all executors; the
    order is part of the result.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in LISTING_ORDERS[table]])
