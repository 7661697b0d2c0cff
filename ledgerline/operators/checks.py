"""PASS/FAIL checks over the warehouse tables and reports.

Every check is one global aggregate, so it always returns exactly one
``(check_name, status, details)`` row, also over empty input, and a FAIL is data, not
an error. ``qa_report`` stacks the six standard checks and adds an OVERALL verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import monthly_twelfths
from ledgerline.operators.quality import ISSUE_TYPES
from ledgerline.operators.revenue import subscription_months

PASS, FAIL = "PASS", "FAIL"


def _verdict(ok: Column) -> Column:
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def _check(df: DataFrame, name: str, ok: Column, details: Column) -> DataFrame:
    return df.select(
        F.lit(name).alias("check_name"), _verdict(ok).alias("status"), details.alias("details")
    )


def qa_no_duplicate_groups(transactions: DataFrame, keys=("sub_id", "tx_date", "status")) -> DataFrame:
    """No (sub_id, tx_date, status) group of the deduplicated payments has two rows."""
    n = (
        transactions.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(F.count_if(F.col("_rows") > 1).alias("n"))
    )
    return _check(
        n,
        "no_duplicates_tx_clean",
        F.col("n") == 0,
        F.concat(F.col("n").cast("string"), F.lit(" duplicate (sub_id,tx_date,status) groups")),
    )


def qa_issue_types_present(issues: DataFrame, required=ISSUE_TYPES) -> DataFrame:
    """Every required issue type was logged; details list the types found."""
    got = (
        issues.where(F.col("issue_type").isNotNull())
        .select("issue_type")
        .distinct()
        .agg(F.sort_array(F.collect_list("issue_type")).alias("got"))
    )
    need = F.array(*[F.lit(t) for t in required])
    ok = F.size(F.array_except(need, F.col("got"))) == 0
    details = F.when(F.size("got") == 0, F.lit("none")).otherwise(F.array_join("got", ","))
    return _check(got, "dq_issues_all_four_types", ok, details)


def qa_one_row_per_subscription(mart: DataFrame) -> DataFrame:
    """The mart's row count equals its number of distinct non-NULL sub_ids."""
    counts = mart.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sub_id").alias("m"))
    return _check(
        counts,
        "dm_one_row_per_sub_id",
        F.col("n") == F.col("m"),
        F.concat(
            F.lit("rows="), F.col("n").cast("string"), F.lit(" distinct_sub_id="), F.col("m").cast("string")
        ),
    )


def qa_mrr_value_present(mrr: DataFrame, value=100) -> DataFrame:
    """Some month's total MRR equals ``value`` exactly (a month total, not one plan)."""
    n = mrr.agg(F.count_if(F.col("mrr") == F.lit(value).cast("decimal(28,6)")).alias("n"))
    return _check(
        n,
        "mrr_s1_annual_100_per_month",
        F.col("n") > 0,
        F.concat(F.lit("months with mrr=100: "), F.col("n").cast("string")),
    )


def qa_payment_count(mart: DataFrame, sub_id: str = "s1", expected: int = 1) -> DataFrame:
    """One subscription's in-period successful payments equal ``expected``; FAIL with
    NULL details when the subscription is missing."""
    n = mart.where(F.col("sub_id") == sub_id).agg(F.max("total_successful_payments").alias("n"))
    return _check(
        n,
        "s1_total_success_excludes_failed_refunded",
        F.coalesce(F.col("n") == expected, F.lit(False)),
        F.concat(F.lit("s1 total_successful_payments="), F.col("n").cast("string")),
    )


def qa_ltv_non_decreasing(ltv: DataFrame) -> DataFrame:
    """No customer's LTV falls from one month to the next.

    With no month pairs at all the check passes, yet its details say
    'decrease found', as the original report does.
    """
    # Led by the same id hash as the LTV series' windows, so the series' partitioning
    # and sort order are reused instead of shuffling again.
    w = Window.partitionBy(F.xxhash64("customer_id"), "customer_id").orderBy("month_start")
    pairs = ltv.select(
        F.col("cumulative_ltv"), F.lag("cumulative_ltv").over(w).alias("_prev"),
        F.lag("month_start").over(w).alias("_prev_month"),
    ).where(F.col("_prev_month").isNotNull())
    ok = pairs.agg(F.bool_and(F.col("cumulative_ltv") >= F.col("_prev")).alias("ok"))
    return _check(
        ok,
        "cumulative_ltv_non_decreasing",
        F.coalesce(F.col("ok"), F.lit(True)),
        F.when(F.col("ok"), F.lit("OK")).otherwise(F.lit("decrease found")),
    )


def qa_subscription_mrr(subscriptions: DataFrame, as_of=None, sub_id: str = "s1", value=100) -> DataFrame:
    """One subscription contributes exactly ``value`` to MRR in each month it touches.

    Fails when it touches no month or has a NULL amount. Contributions are compared
    in exact twelfths.
    """
    months = subscription_months(subscriptions.where(F.col("sub_id") == sub_id), as_of)
    target = F.lit(value).cast("decimal(20,2)") * F.lit(12).cast("decimal(2,0)")
    agg = months.agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(
            F.coalesce(monthly_twelfths("amount", "plan_type") == target, F.lit(False))
        ).alias("matching"),
    )
    ok = (F.col("months") > 0) & (F.col("matching") == F.col("months"))
    details = F.concat(
        F.lit(f"{sub_id}: "),
        F.col("matching").cast("string"),
        F.lit(" of "),
        F.col("months").cast("string"),
        F.lit(f" months contribute {value}"),
    )
    return _check(agg, "subscription_mrr_per_month", ok, details)


def qa_report(checks: list[DataFrame]) -> DataFrame:
    """The checks stacked, then an OVERALL row: FAIL when any check fails, with the
    number of passing checks out of the number of checks."""
    stacked = reduce(lambda a, b: a.unionByName(b), checks)
    total = len(checks)
    overall = stacked.agg(
        F.count_if(F.col("status") == FAIL).alias("_failed"),
        F.count_if(F.col("status") == PASS).alias("_passed"),
    ).select(
        F.lit("OVERALL").alias("check_name"),
        _verdict(F.col("_failed") == 0).alias("status"),
        F.concat(F.col("_passed").cast("string"), F.lit(f" of {total} checks passed")).alias("details"),
    )
    return stacked.unionByName(overall)
