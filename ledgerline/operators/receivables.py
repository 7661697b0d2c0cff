"""Accounts receivable: what subscriptions still owe on a day, and for how long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import is_annual
from ledgerline.functions.periods import date_lit

OWED = "decimal(28,2)"


def _periods_begun(day: Column) -> Column:
    """How many billing periods of ``start_date`` and ``_step`` months begin by the day."""
    months = (F.year(day) - F.year("start_date")) * 12 + F.month(day) - F.month("start_date")
    whole = months - (F.add_months("start_date", months) > day).cast("int")
    return F.when(day < F.col("start_date"), 0).otherwise(F.floor(whole / F.col("_step")) + 1)


def receivables_aging(subscriptions: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Per subscription with unpaid billing periods: how many, since when, and what it owes by age.

    A period is due in full on its first day, every month or, on annual plans, every twelve. Each
    successful payment up to ``as_of`` settles the oldest open period; surplus payments are ignored.
    Periods are counted from dates and never listed.
    """
    day = date_lit(as_of)
    due = subscriptions.where("start_date IS NOT NULL AND amount IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)").withColumns(
        {"_step": F.when(is_annual("plan_type"), 12).otherwise(1), "_until": F.least(day, "end_date")}
    )
    paid = payments.where((F.col("status") == "Success") & (F.col("tx_date") <= day)).groupBy("sub_id").agg(F.count("*").alias("_payments"))

    def begun(days_ago: int) -> Column:
        return _periods_begun(F.least(F.col("_until"), F.date_sub(day, days_ago)))

    settled = F.coalesce("_payments", F.lit(0))
    counted = due.join(paid, "sub_id", "left").withColumns({"_all": begun(0), "_paid": settled, "_31": begun(31), "_61": begun(61), "_91": begun(91)})
    open_ones = counted.where("_all > _paid")

    def owed(upper: str, lower: str | None = None) -> Column:
        """The price of the open periods among the first ``upper`` but not among the first ``lower``."""
        after = F.greatest("_paid", lower) if lower else F.col("_paid")
        return (F.greatest(F.col(upper) - after, F.lit(0)).cast("decimal(15,0)") * F.col("amount")).cast(OWED)

    return open_ones.select(
        "sub_id",
        "customer_id",
        (F.col("_all") - F.col("_paid")).cast("bigint").alias("unpaid_periods"),
        F.add_months("start_date", (F.col("_paid") * F.col("_step")).cast("int")).alias("oldest_due"),
        owed("_all").alias("owed"),
        owed("_all", "_31").alias("owed_0_30"),
        owed("_31", "_61").alias("owed_31_60"),
        owed("_61", "_91").alias("owed_61_90"),
        owed("_91").alias("owed_over_90"),
    )
