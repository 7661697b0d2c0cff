"""Recurring revenue by customer account: concentration, churn and retention of signup cohorts.

A customer's MRR in a month is the sum of the monthly prices of its subscriptions that touch the
month. It is built from price changes per customer, so a customer with very many subscriptions
counts as a few rows per month before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import from_twelfths, monthly_twelfths
from ledgerline.functions.periods import covering_totals, date_lit, month_series, month_start
from ledgerline.functions.ranks import score_in_parts
from ledgerline.operators.revenue import customer_islands, subscription_intervals
from ledgerline.plans.storage import materialize

TOP_PERCENTS = (1, 5, 10)


def customer_mrr(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """(customer_id, month_start, c12): each customer's MRR in twelfths, up to the as_of month.

    Subscriptions without a customer_id or an amount are left out.
    """
    last = month_start(date_lit(as_of))
    priced = (
        subscription_intervals(subscriptions, as_of)
        .where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull() & (F.col("lo") <= last))
        .select("customer_id", "lo", F.least("hi", last).alias("hi"), monthly_twelfths("amount", "plan_type").alias("c12"))
    )
    return covering_totals(priced, ["customer_id"], ["c12"]).select("customer_id", "month_start", "c12")


def revenue_concentration(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Per month, the share of MRR that the top 1, 5 and 10 percent of customers hold.

    Customers with equal MRR are counted together, so a month is ordered by its distinct values
    and not by its customers.
    """
    month = Window.partitionBy("month_start")
    values = customer_mrr(subscriptions, as_of).groupBy("month_start", "c12").agg(F.count("*").alias("holders"))
    ranked = values.select(
        "*",
        F.sum("holders").over(month).alias("customers"),
        (F.sum("holders").over(month.orderBy(F.desc("c12"))) - F.col("holders")).alias("above"),
    )
    held = []
    for percent in TOP_PERCENTS:
        top = F.ceil(F.col("customers") * percent / 100)
        taken = F.greatest(F.lit(0), F.least("holders", top - F.col("above")))
        held.append(F.sum(F.col("c12") * taken).alias(f"top_{percent}"))
    totals = ranked.groupBy("month_start").agg(
        F.sum("holders").alias("customers"), F.sum(F.col("c12") * F.col("holders")).alias("c12"), *held
    )
    total = F.col("c12").cast("double")
    shares = [F.when(total != 0, F.col(f"top_{p}").cast("double") / total).alias(f"top_{p}_share") for p in TOP_PERCENTS]
    return totals.select("month_start", "customers", from_twelfths("c12").alias("mrr"), *shares)


def customer_churn_by_month(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Customers with a subscription in the month and none in the next, and the MRR that went with them.

    Open subscriptions never end. A customer that comes back and leaves again counts again.
    """
    endless = subscriptions.withColumn("end_date", F.coalesce("end_date", F.lit("9999-12-31").cast("date")))
    left = customer_islands(endless).where(F.col("hi") <= month_start(date_lit(as_of))).select("customer_id", "hi")
    # What runs in a customer's last month ends in it.
    ending = (
        subscription_intervals(endless)
        .groupBy("customer_id", "hi")
        .agg(F.sum(F.coalesce(monthly_twelfths("amount", "plan_type"), F.lit(0))).alias("c12"))
    )
    return (
        left.join(ending, ["customer_id", "hi"])
        .groupBy(F.col("hi").alias("month_start"))
        .agg(F.count("*").alias("churned_customers"), from_twelfths(F.sum("c12")).alias("churned_mrr"))
    )


def net_revenue_retention_by_cohort(customers: DataFrame, subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Per signup month and calendar month, the MRR kept from what the cohort's customers started with.

    A customer's base is the MRR of its first month. Rises above it are expansion, falls below it
    contraction, and the base of a customer without a subscription in the month is churned.
    """
    own = Window.partitionBy("customer_id").orderBy("month_start")
    based = customer_mrr(subscriptions, as_of).select(
        "*", F.first("c12").over(own).alias("base"), (F.row_number().over(own) == 1).alias("starts")
    )
    cohorts = customers.where(F.col("signup_date").isNotNull()).select("customer_id", month_start("signup_date").alias("cohort_month"))
    rise = F.col("c12") - F.col("base")
    months = based.join(cohorts, "customer_id").groupBy("cohort_month", "month_start").agg(
        F.sum(F.when(F.col("starts"), F.col("base"))).alias("started"),
        F.sum("c12").alias("mrr"),
        F.sum(F.when(rise > 0, rise)).alias("expansion"),
        F.sum(F.when(rise < 0, -rise)).alias("contraction"),
        F.sum("base").alias("kept"),
    )
    # From here on there is one row per cohort and month, which the calendar bounds.
    every = months.groupBy("cohort_month").agg(F.min("month_start").alias("lo")).select(
        "cohort_month", F.explode(month_series("lo", month_start(date_lit(as_of)))).alias("month_start")
    )
    filled = every.join(months, ["cohort_month", "month_start"], "left").na.fill(0)
    so_far = Window.partitionBy("cohort_month").orderBy("month_start")
    running = filled.withColumn("starting", F.sum("started").over(so_far))
    starting = F.col("starting").cast("double")
    return running.select(
        "cohort_month",
        "month_start",
        from_twelfths("starting").alias("starting_mrr"),
        from_twelfths("mrr").alias("mrr"),
        from_twelfths("expansion").alias("expansion_mrr"),
        from_twelfths("contraction").alias("contraction_mrr"),
        from_twelfths(F.col("starting") - F.col("kept")).alias("churned_mrr"),
        F.when(starting != 0, F.col("mrr").cast("double") / starting).alias("net_retention"),
    )


#: Scores of paying customers run from 1 to this.
RFM_LEVELS = 5


def customer_rfm_scores(customers: DataFrame, subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Paying customers scored from 1 to 5 by how recently, how often and how much they paid.

    Each score rates a customer against all paying customers, and equal values score alike. Payments are
    summed per subscription before customers are looked up.
    """
    paid = (
        payments.where("status = 'Success' AND tx_date IS NOT NULL")
        .groupBy("sub_id")
        .agg(F.max("tx_date").alias("last_payment"), F.count("*").alias("payments"))
    )
    value = F.coalesce("amount", F.lit(0)).cast("decimal(12,2)") * F.col("payments").cast("decimal(15,0)")
    paying = materialize(
        paid.join(subscriptions, "sub_id")
        .groupBy("customer_id")
        .agg(F.max("last_payment").alias("last_payment"), F.sum("payments").alias("payments"), F.sum(value).cast("decimal(28,2)").alias("spend"))
        .join(customers.select("customer_id"), "customer_id"),
        "paying_customers",
    )
    return paying.select(
        "*",
        score_in_parts(paying, "last_payment", RFM_LEVELS).alias("recency_score"),
        score_in_parts(paying, "payments", RFM_LEVELS).alias("frequency_score"),
        score_in_parts(paying, "spend", RFM_LEVELS).alias("spend_score"),
    )
