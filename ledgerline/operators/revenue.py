"""Recurring revenue: subscription months, MRR and its splits, bridge and activity.

A subscription touches every calendar month from its start month to the month of its
end date, or of ``as_of`` while it is open. It contributes its full monthly price to
each (an annual price divided by 12) with no proration, so an annual plan spanning 13
calendar months yields 13/12 of its price. Payments play no part in MRR.

The MRR operators never expand subscriptions into months: they sum +/- price deltas
at the first and after the last month of each subscription and expand only the
months of the result (see ``covering_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.islands import number_islands
from ledgerline.functions.money import from_twelfths, full_twelfths, is_annual, monthly_twelfths
from ledgerline.functions.periods import (
    covering_totals,
    date_lit,
    month_series,
    month_start,
)


def subscription_intervals(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """S with ``lo`` and ``hi``, its first and last month; only rows with lo <= hi.

    hi is the month of coalesce(end_date, as_of). The months are compared after
    truncation, so a subscription that ends earlier in its start month keeps that
    one month, while a NULL start or a reversed month range has none.
    """
    lo = month_start("start_date")
    hi = month_start(F.coalesce(F.col("end_date"), date_lit(as_of)))
    return (
        subscriptions.select("*", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
    )


def subscription_months(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """One row per subscription and calendar month it touches.

    This is the one operator that materialises every month; closed subscriptions run
    into future months with no cap, so a 9999-12-31 end yields months to 9999-12-01.
    """
    lo = month_start("start_date")
    hi = month_start(F.coalesce(F.col("end_date"), date_lit(as_of)))
    return subscriptions.select(
        "sub_id", "plan_type", "amount", F.explode(month_series(lo, hi)).alias("month_start")
    )


def _mrr_value() -> F.Column:
    return F.when(F.col("c12_n") > 0, from_twelfths("c12")).alias("mrr")


def _priced_intervals(subscriptions: DataFrame, as_of=None) -> DataFrame:
    return subscription_intervals(subscriptions, as_of).withColumn(
        "c12", monthly_twelfths("amount", "plan_type")
    )


def mrr_by_month(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Per month with at least one subscription month: the exact sum of monthly prices,
    rounded half away from zero to 6 decimals; NULL when all amounts are NULL."""
    totals = covering_totals(_priced_intervals(subscriptions, as_of), [], ["c12"])
    return totals.select("month_start", _mrr_value())


def mrr_by_plan_type(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """MRR per month and plan_type as stored (case kept, NULL its own group)."""
    totals = covering_totals(_priced_intervals(subscriptions, as_of), ["plan_type"], ["c12"])
    return totals.select("month_start", "plan_type", _mrr_value())


def mrr_by_country(subscriptions: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """MRR per month and the subscription's customer country (NULL when unknown)."""
    priced = _priced_intervals(subscriptions, as_of).join(
        customers.select("customer_id", "country"), "customer_id", "left"
    )
    totals = covering_totals(priced, ["country"], ["c12"])
    return totals.select("month_start", "country", _mrr_value())


def mrr_movements(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """MRR bridge per month: total, new and churned recurring revenue, with no gaps.

    Subscriptions with a price take part, from their first month f to their last l.
    new_mrr sums prices with f in the month, churned_mrr those whose l was the
    previous month, and mrr = previous mrr + new_mrr - churned_mrr.
    """
    priced = _priced_intervals(subscriptions, as_of).where(F.col("amount").isNotNull())
    events = priced.select(
        F.col("lo").alias("m"), F.col("c12").alias("new12"), F.lit(None).cast("decimal(25,2)").alias("churn12")
    ).unionByName(
        priced.select(
            F.add_months("hi", 1).alias("m"), F.lit(None).cast("decimal(25,2)").alias("new12"), F.col("c12").alias("churn12")
        )
    )
    per_month = events.groupBy("m").agg(
        F.coalesce(F.sum("new12"), F.lit(0)).alias("new12"),
        F.coalesce(F.sum("churn12"), F.lit(0)).alias("churn12"),
    )
    # One row per change month; the calendar bounds their number (two per month at
    # most), so ordering them in a single window is cheap at any data volume.
    w = Window.orderBy("m")
    running = per_month.select(
        "m",
        "new12",
        "churn12",
        F.sum(F.col("new12") - F.col("churn12"))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("mrr12"),
        F.lead("m").over(w).alias("next_m"),
    )
    # The last change month is the month after the latest end: outside the range.
    spans = running.where(F.col("next_m").isNotNull()).select(
        "new12",
        "churn12",
        "mrr12",
        F.posexplode(month_series(F.col("m"), F.add_months("next_m", -1))).alias("pos", "month_start"),
    )
    first = F.col("pos") == 0
    return spans.select(
        "month_start",
        from_twelfths("mrr12").alias("mrr"),
        from_twelfths(F.when(first, F.col("new12")).otherwise(F.lit(0))).alias("new_mrr"),
        from_twelfths(F.when(first, F.col("churn12")).otherwise(F.lit(0))).alias("churned_mrr"),
    )


def customer_islands(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Each customer's activity as disjoint month ranges: (customer_id, island, lo, hi).

    A customer is active in a month when one of its subscriptions touches it. Its
    subscriptions' month ranges, sorted by first month, are merged where they overlap
    or touch; ``island`` numbers the merged ranges from 1 in time order. The
    numbering is balanced even for a customer with a very large number of
    subscriptions (see ``number_islands``). Subscriptions without a customer_id are
    left out.
    """
    iv = subscription_intervals(subscriptions, as_of).where(F.col("customer_id").isNotNull())
    numbered = number_islands(
        iv.select("customer_id", "sub_id", "lo", "hi"),
        "customer_id",
        [F.col("lo"), F.col("hi"), F.col("sub_id")],
        start=F.col("lo"),
        reach=F.add_months("hi", 1),
    )
    return numbered.groupBy("customer_id", F.col("_island").alias("island")).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def active_subscriptions_by_month(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Per month: subscriptions touching it and distinct (non-NULL) customers behind them.

    Customers are counted over their merged activity islands, so each customer
    counts once per month without expanding any subscription into months.
    """
    subs = covering_totals(subscription_intervals(subscriptions, as_of).select("lo", "hi"), [])
    custs = covering_totals(customer_islands(subscriptions, as_of).select("lo", "hi"), [])
    return subs.join(custs.withColumnRenamed("n", "c"), "month_start", "left").select(
        "month_start",
        F.col("n").cast("bigint").alias("active_subscriptions"),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("active_customers"),
    )


def customer_movements(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Customer-count bridge per month, with no gaps from the first active month to the last.

    active_customers have a subscription touching the month; new_customers start
    their first activity in it; reactivated_customers come back after at least one
    inactive month; churned_customers were active in the previous month and are not
    in this one. Law: active = previous active + new + reactivated - churned.
    """
    islands = customer_islands(subscriptions, as_of)
    first = F.col("island") == 1
    starts = islands.select(
        F.col("lo").alias("m"),
        first.cast("int").alias("new"),
        (~first).cast("int").alias("back"),
        F.lit(0).alias("gone"),
    )
    ends = islands.select(
        F.add_months("hi", 1).alias("m"), F.lit(0).alias("new"), F.lit(0).alias("back"), F.lit(1).alias("gone")
    )
    per_month = starts.unionByName(ends).groupBy("m").agg(
        F.sum("new").alias("new"), F.sum("back").alias("back"), F.sum("gone").alias("gone")
    )
    # One row per change month, bounded by the calendar: one ordered window suffices.
    w = Window.orderBy("m")
    running = per_month.select(
        "m",
        "new",
        "back",
        "gone",
        F.sum(F.col("new") + F.col("back") - F.col("gone"))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("active"),
        F.lead("m").over(w).alias("next_m"),
    )
    spans = running.where(F.col("next_m").isNotNull()).select(
        "new",
        "back",
        "gone",
        "active",
        F.posexplode(month_series(F.col("m"), F.add_months("next_m", -1))).alias("pos", "month_start"),
    )
    on_change = F.col("pos") == 0
    return spans.select(
        "month_start",
        F.col("active").cast("bigint").alias("active_customers"),
        F.when(on_change, F.col("new")).otherwise(F.lit(0)).cast("bigint").alias("new_customers"),
        F.when(on_change, F.col("back")).otherwise(F.lit(0)).cast("bigint").alias("reactivated_customers"),
        F.when(on_change, F.col("gone")).otherwise(F.lit(0)).cast("bigint").alias("churned_customers"),
    )


def subscription_status_snapshot(subscriptions: DataFrame, as_of=None) -> DataFrame:
    """Each subscription's state on as_of: invalid, future, ended or active."""
    d = date_lit(as_of)
    start, end = F.col("start_date"), F.col("end_date")
    state = (
        F.when(start.isNull() | (end < start), F.lit("invalid"))
        .when(start > d, F.lit("future"))
        .when(end < d, F.lit("ended"))
        .otherwise(F.lit("active"))
    )
    return subscriptions.select("sub_id", "customer_id", state.alias("state"))


def collected_by_month(subscriptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cash collected per payment month: each successful payment at its subscription's
    price, no period filter. Payments are counted per (sub_id, month) before the join,
    so a subscription with millions of payments joins as one row per month."""
    paid = (
        transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy("sub_id", month_start("tx_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    priced = paid.join(
        subscriptions.where(F.col("amount").isNotNull()).select("sub_id", "amount"), "sub_id"
    )
    return priced.groupBy("month_start").agg(
        F.sum(F.col("amount") * F.col("payments")).alias("collected")
    )


def mrr_vs_collected(subscriptions: DataFrame, transactions: DataFrame, as_of=None) -> DataFrame:
    """Contracted MRR next to cash collected, per month present on either side."""
    mrr = mrr_by_month(subscriptions, as_of)
    cash = collected_by_month(subscriptions, transactions)
    return mrr.join(cash, "month_start", "full").select(
        "month_start", "mrr", F.col("collected").cast("decimal(28,6)").alias("collected")
    )


def deferred_revenue_by_month(subscriptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Revenue billed, recognized and still deferred, per month and without gaps.

    A successful payment is billed in its month at its subscription's price. An annual one is
    recognized in twelve equal parts from that month on, any other at once.
    """
    paid = (
        transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy("sub_id", month_start("tx_date").alias("month"))
        .agg(F.count("*").alias("payments"))
    )
    prices = subscriptions.where(F.col("amount").isNotNull()).select("sub_id", "amount", is_annual("plan_type").alias("annual"))
    billed = paid.join(prices, "sub_id").groupBy("month", "annual").agg(F.sum(F.col("amount") * F.col("payments")).alias("value"))
    # At most two rows per month are left, so what follows is bounded by the calendar.
    last = F.when(F.col("annual"), F.add_months("month", 11)).otherwise(F.col("month"))
    parts = billed.select("annual", "value", F.posexplode(month_series("month", last)).alias("pos", "month_start"))
    months = parts.groupBy("month_start").agg(
        F.sum(F.when(F.col("pos") == 0, full_twelfths("value"))).alias("billed"),
        F.sum(F.when(F.col("annual"), F.col("value")).otherwise(full_twelfths("value"))).alias("recognized"),
    )
    every = months.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    filled = every.select(F.explode(month_series("lo", "hi")).alias("month_start")).join(months, "month_start", "left").na.fill(0)
    open_ = F.sum(F.col("billed") - F.col("recognized")).over(Window.orderBy("month_start"))
    return filled.select(
        "month_start",
        from_twelfths("billed").alias("billed"),
        from_twelfths("recognized").alias("recognized"),
        from_twelfths(open_).alias("deferred"),
    )
