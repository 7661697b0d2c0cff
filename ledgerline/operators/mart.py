"""The per-subscription sales mart and the customer and subscription roll-ups on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.periods import date_lit
from ledgerline.operators.quality import in_period


def _successes_by_day(transactions: DataFrame) -> DataFrame:
    """Successful dated payments counted per (sub_id, tx_date) before any join."""
    return (
        transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy("sub_id", "tx_date")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def in_period_successes(subscriptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """(sub_id, total_successful_payments) for subscriptions with an in-period success.

    Written as an equi-join on sub_id with the period as a residual filter, then an
    aggregate: a correlated count carried over literally would plan as a nested-loop
    or Cartesian join.
    """
    subs = subscriptions.select("sub_id", "start_date", "end_date")
    return (
        _successes_by_day(transactions)
        .join(subs, "sub_id")
        .where(in_period(F.col("tx_date"), F.col("start_date"), F.col("end_date")))
        .groupBy("sub_id")
        .agg(F.sum("payments").alias("total_successful_payments"))
    )


def sales_performance_mart(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, as_of=None) -> DataFrame:
    """One row per subscription: customer name and country, duration in days and the
    count of in-period successful payments.

    Duration is coalesce(end_date, as_of) - start_date with no +1 and no clamp; as_of
    only replaces today's date and filters nothing.
    """
    duration = F.datediff(F.coalesce(F.col("end_date"), date_lit(as_of)), F.col("start_date"))
    with_customer = subscriptions.join(
        customers.select("customer_id", "company_name", "country"), "customer_id", "left"
    )
    return with_customer.join(in_period_successes(subscriptions, transactions), "sub_id", "left").select(
        "sub_id",
        "company_name",
        "country",
        duration.cast("int").alias("subscription_duration_days"),
        F.coalesce(F.col("total_successful_payments"), F.lit(0)).cast("bigint").alias(
            "total_successful_payments"
        ),
    )


def mart_by_country(mart: DataFrame) -> DataFrame:
    """Country roll-up of the mart: subscriptions, successes and mean duration."""
    return mart.groupBy("country").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("total_successful_payments").cast("bigint").alias("total_successful_payments"),
        F.avg("subscription_duration_days").cast("double").alias("avg_duration_days"),
    )


def customer_subscription_summary(customers: DataFrame, status: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per customer: subscriptions, how many are active, first start and last end.

    ``status`` is ``subscription_status_snapshot`` of the same subscriptions.
    """
    per_customer = (
        subscriptions.join(status.select("sub_id", "state"), "sub_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("subscriptions"),
            F.count_if(F.col("state") == "active").alias("active_subscriptions"),
            F.min("start_date").alias("first_start_date"),
            F.max("end_date").alias("last_end_date"),
        )
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
        F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
        "first_start_date",
        "last_end_date",
    )


def customer_360(
    customers: DataFrame,
    subscriptions: DataFrame,
    mart: DataFrame,
    ltv_snapshot: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """One wide row per customer: profile, subscriptions, successful payments, LTV and
    the number of logged issues that name one of its subscriptions."""
    subs = subscriptions.select("sub_id", "customer_id")
    per_sub = subs.join(mart.select("sub_id", "total_successful_payments"), "sub_id", "left").join(
        issues.where(F.col("sub_id").isNotNull())
        .groupBy("sub_id")
        .agg(F.count(F.lit(1)).alias("_issues")),
        "sub_id",
        "left",
    )
    per_customer = per_sub.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("total_successful_payments").alias("successful_payments"),
        F.sum("_issues").alias("issues"),
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .join(ltv_snapshot.select("customer_id", "cumulative_ltv"), "customer_id", "left")
        .select(
            "customer_id",
            "company_name",
            "country",
            "signup_date",
            F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
            F.coalesce("successful_payments", F.lit(0)).cast("bigint").alias("successful_payments"),
            "cumulative_ltv",
            F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"),
        )
    )


def subscription_payment_profile(subscriptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per subscription: in-period successes, failures and refunds, out-of-period
    payments, and the first and last successful payment dates.

    T already holds one row per (sub_id, day, status), so a subscription contributes
    at most three rows per day to the join.
    """
    subs = subscriptions.select("sub_id", "start_date", "end_date")
    pays = transactions.where(F.col("tx_date").isNotNull()).select("sub_id", "tx_date", "status")
    joined = subs.join(pays, "sub_id")
    inside = F.coalesce(in_period(F.col("tx_date"), F.col("start_date"), F.col("end_date")), F.lit(False))
    status = F.col("status")
    success = status == "Success"
    per_sub = joined.groupBy("sub_id").agg(
        F.count_if(inside & success).alias("successes_in_period"),
        F.count_if(inside & (status == "Failed")).alias("failures_in_period"),
        F.count_if(inside & (status == "Refunded")).alias("refunds_in_period"),
        F.count_if(~inside).alias("out_of_period"),
        F.min(F.when(success, F.col("tx_date"))).alias("first_success"),
        F.max(F.when(success, F.col("tx_date"))).alias("last_success"),
    )
    counts = ["successes_in_period", "failures_in_period", "refunds_in_period", "out_of_period"]
    return subscriptions.select("sub_id").join(per_sub, "sub_id", "left").select(
        "sub_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "first_success",
        "last_success",
    )
