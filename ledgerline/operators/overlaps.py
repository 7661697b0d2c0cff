"""Subscriptions of one customer on one plan that run at the same time: a likely double booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OWNER = ["customer_id", "plan_type"]
ENDLESS = "9999-12-31"


def subscription_overlap_conflicts(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions that share at least a day with another of the same customer and plan.

    ``conflicts`` is counted without forming pairs: those that start by my last day, less those that
    end before my first, less myself. ``conflict_group`` is the smallest sub_id among all that
    overlap directly or through others. Both come from one row per customer, plan and
    calendar day, so a customer with very many subscriptions is no larger than its calendar.
    """
    last_day = F.coalesce("end_date", F.lit(ENDLESS).cast("date"))
    running = subscriptions.where(
        F.col("customer_id").isNotNull() & F.col("plan_type").isNotNull() & (F.col("start_date") <= last_day)
    ).withColumn("_last", last_day)

    starts = running.select(*OWNER, F.col("start_date").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends"), F.col("_last").alias("reach"), "sub_id")
    ends = running.select(
        *OWNER, F.col("_last").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends"), F.lit(None).cast("date").alias("reach"), F.lit(None).cast("string").alias("sub_id")
    )
    days = starts.unionByName(ends).groupBy(*OWNER, "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.max("reach").alias("reach"), F.min("sub_id").alias("first_id")
    )
    by_day = Window.partitionBy(*OWNER).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    apart = (F.col("starts") > 0) & F.coalesce(F.col("day") > F.max("reach").over(earlier), F.lit(True))
    totals = days.select(
        "*",
        F.sum("starts").over(by_day).alias("started"),
        F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("ended"),
        apart.cast("int").alias("apart"),
    ).withColumn("stretch", F.sum("apart").over(by_day))
    grouped = totals.withColumn("conflict_group", F.min("first_id").over(Window.partitionBy(*OWNER, "stretch")))

    at_start = grouped.select(*OWNER, F.col("day").alias("start_date"), "ended", "conflict_group")
    at_end = grouped.select(*OWNER, F.col("day").alias("_last"), "started")
    counted = running.join(at_start, [*OWNER, "start_date"]).join(at_end, [*OWNER, "_last"])
    return counted.withColumn("conflicts", F.col("started") - F.col("ended") - 1).where("conflicts > 0").select(
        *subscriptions.columns, "conflicts", "conflict_group"
    )
