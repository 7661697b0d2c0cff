"""Customer lifetime value: calendars, monthly spend, cumulative LTV and cohorts.

Spend values each successful payment at its subscription's price, with no period
filter and no refund netting. On the ``cash`` basis a payment is worth the full
price; on the ``amortized`` basis an annual payment is worth a twelfth of it, booked
once in the month of payment. Money is carried in exact twelfths through every sum
and running sum and divided once at the end (see ``ledgerline.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import from_twelfths, full_twelfths, monthly_twelfths
from ledgerline.functions.periods import date_lit, month_series, month_start, months_from

CASH = "cash"
AMORTIZED = "amortized"


def customer_months(customers: DataFrame, as_of=None) -> DataFrame:
    """One row per customer and month from the signup month to the as_of month."""
    return customers.select(
        "customer_id",
        "company_name",
        F.explode(month_series(month_start("signup_date"), month_start(date_lit(as_of)))).alias(
            "month_start"
        ),
    )


def successful_payments_by_month(transactions: DataFrame) -> DataFrame:
    """Successful dated payments counted per (sub_id, month).

    Counting before any join turns a subscription's payments into at most one row
    per month, which removes the skew of a subscription holding a large share of
    all payments from every join that follows.
    """
    return (
        transactions.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy("sub_id", month_start("tx_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def _payment_twelfths(basis: str):
    if basis == CASH:
        return full_twelfths("amount")
    if basis == AMORTIZED:
        return monthly_twelfths("amount", "plan_type")
    raise ValueError(f"unknown spend basis {basis!r}")


def _spend_twelfths(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, basis: str) -> DataFrame:
    """(customer_id, signup_month, month_start, spend12): spend per customer and month
    in twelfths; NULL when every priced payment had a NULL amount."""
    priced = (
        successful_payments_by_month(transactions)
        .join(subscriptions.select("sub_id", "customer_id", "plan_type", "amount"), "sub_id")
        .join(
            customers.select("customer_id", month_start("signup_date").alias("signup_month")),
            "customer_id",
        )
    )
    return priced.groupBy("customer_id", "signup_month", "month_start").agg(
        F.sum(_payment_twelfths(basis) * F.col("payments")).alias("spend12")
    )


def monthly_spend(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, basis: str = CASH) -> DataFrame:
    """Per customer and payment month with a successful payment: the value paid."""
    return _spend_twelfths(customers, subscriptions, transactions, basis).select(
        "customer_id", "month_start", from_twelfths("spend12").alias("monthly_spend")
    )


def monthly_spend_cash(customers, subscriptions, transactions) -> DataFrame:
    return monthly_spend(customers, subscriptions, transactions, CASH)


def monthly_spend_amortized(customers, subscriptions, transactions) -> DataFrame:
    return monthly_spend(customers, subscriptions, transactions, AMORTIZED)


def by_customer(*extra: str) -> Window:
    """A window per customer (and ``extra`` keys), led by a 64-bit hash of the id.

    Customer ids share long common prefixes, which make Spark's prefix-based sort
    fall back to full comparisons; a leading hash gives every row a distinct
    integer prefix. The hash adds no grouping: rows still cluster by customer_id.
    """
    return Window.partitionBy(F.xxhash64("customer_id"), "customer_id", *extra)


def ltv_series(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, as_of=None, basis: str = CASH) -> DataFrame:
    """Zero-filled monthly spend and its running total per customer, plus ``cohort_month``.

    Calendar rows (one per customer and month from signup to the as_of month) and
    spend rows (one per customer and payment month inside that range; spend outside
    it is dropped, not carried) are stacked and shuffled once by customer. Two
    windows over that one partitioning give the month's spend and the running
    total; the calendar row sorts after the spend row of its month. The running sum
    is over exact twelfths.
    """
    asof_month = month_start(date_lit(as_of))
    no_spend = F.lit(None).cast("decimal(38,2)")
    calendar = customers.select(
        "customer_id",
        "company_name",
        F.explode(month_series(month_start("signup_date"), asof_month)).alias("month_start"),
        no_spend.alias("spend12"),
        F.lit(1).alias("_calendar"),
    )
    spend = (
        _spend_twelfths(customers, subscriptions, transactions, basis)
        .where(F.col("month_start").between(F.col("signup_month"), asof_month))
        .select(
            "customer_id",
            F.lit(None).cast("string").alias("company_name"),
            "month_start",
            F.col("spend12").cast("decimal(38,2)").alias("spend12"),
            F.lit(0).alias("_calendar"),
        )
    )
    running = by_customer().orderBy("month_start", "_calendar").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = calendar.unionByName(spend).select(
        "*",
        F.sum("spend12").over(by_customer("month_start")).alias("_month12"),
        F.sum("spend12").over(running).alias("_cum12"),
        F.min("month_start").over(by_customer()).alias("cohort_month"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return rows.where(F.col("_calendar") == 1).select(
        "customer_id",
        "company_name",
        "month_start",
        from_twelfths(F.coalesce(F.col("_month12"), zero)).alias("monthly_spend"),
        from_twelfths(F.coalesce(F.col("_cum12"), zero)).alias("cumulative_ltv"),
        "cohort_month",
    )


def cumulative_ltv(customers, subscriptions, transactions, as_of=None, basis: str = CASH) -> DataFrame:
    """Cumulative LTV month by month from signup, each payment at the full price."""
    return ltv_series(customers, subscriptions, transactions, as_of, basis).drop("cohort_month")


def cumulative_ltv_amortized(customers, subscriptions, transactions, as_of=None) -> DataFrame:
    """Cumulative LTV where an annual payment is worth a twelfth of its price."""
    return cumulative_ltv(customers, subscriptions, transactions, as_of, AMORTIZED)


def customer_ltv_snapshot(customers, subscriptions, transactions, as_of=None, basis: str = CASH) -> DataFrame:
    """Each customer's LTV at the as_of month: customers whose signup month is not after it.

    Equal to the as_of-month row of ``cumulative_ltv`` but computed as one sum of the
    spend inside [signup month, as_of month], without building the monthly calendar.
    """
    asof_month = month_start(date_lit(as_of))
    spend = (
        _spend_twelfths(customers, subscriptions, transactions, basis)
        .where(F.col("month_start").between(F.col("signup_month"), asof_month))
        .groupBy("customer_id")
        .agg(F.sum("spend12").alias("spend12"))
    )
    eligible = customers.where(month_start("signup_date") <= asof_month).select(
        "customer_id", "company_name"
    )
    return eligible.join(spend, "customer_id", "left").select(
        "customer_id",
        "company_name",
        from_twelfths(F.coalesce(F.col("spend12"), F.lit(0))).alias("cumulative_ltv"),
    )


def top_customers_by_ltv(snapshot: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the highest LTV (ties by customer_id), ranked 1..n.

    The ordered limit runs as a per-partition top-n and a final merge; the rank
    window then sees only n rows.
    """
    order = [F.col("cumulative_ltv").desc(), F.col("customer_id").asc_nulls_last()]
    top = snapshot.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("ltv_rank"),
        "customer_id",
        "company_name",
        "cumulative_ltv",
    )


def ltv_by_signup_cohort(ltv: DataFrame) -> DataFrame:
    """Average and total LTV by signup cohort and customer age in months.

    ``ltv`` is the output of ``ltv_series`` (with cohort_month).
    """
    return (
        ltv.groupBy(
            "cohort_month", months_from("cohort_month", "month_start").alias("months_since_signup")
        )
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("cumulative_ltv").alias("_total"))
        .select(
            "cohort_month",
            "months_since_signup",
            "customers",
            F.col("_total").cast("decimal(28,6)").alias("total_ltv"),
            (F.col("_total").cast("double") / F.col("customers")).alias("avg_ltv"),
        )
    )


def cohort_retention(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, as_of=None) -> DataFrame:
    """Per signup cohort and months since signup: cohort size and paying customers.

    A customer pays in a month when one of its subscriptions has a successful
    payment dated in it. Every cohort gets a row for each month up to as_of.
    """
    asof_month = month_start(date_lit(as_of))
    members = customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    ).where(F.col("cohort_month") <= asof_month)
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    grid = sizes.select(
        "cohort_month",
        "cohort_customers",
        F.explode(F.sequence(F.lit(0), months_from("cohort_month", asof_month))).alias(
            "months_since_signup"
        ),
    )
    paying = (
        successful_payments_by_month(transactions)
        .join(subscriptions.select("sub_id", "customer_id"), "sub_id")
        .join(members, "customer_id")
        .where(F.col("month_start").between(F.col("cohort_month"), asof_month))
        .select("customer_id", "cohort_month", "month_start")
        .distinct()
        .groupBy("cohort_month", months_from("cohort_month", "month_start").alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("paying_customers"))
    )
    return grid.join(paying, ["cohort_month", "months_since_signup"], "left").select(
        "cohort_month",
        "months_since_signup",
        "cohort_customers",
        F.coalesce(F.col("paying_customers"), F.lit(0)).cast("bigint").alias("paying_customers"),
    )
