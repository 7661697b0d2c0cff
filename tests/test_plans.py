"""Physical plans: the shapes that matter at scale."""

from __future__ import annotations

import pytest
from conftest import data_dir

from ledgerline.plans import jobs
from ledgerline.plans.storage import Scratch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_has_no_cartesian_or_nested_loop_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.sales_performance_mart(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name",
    ["qa_report", "customer_360", "cumulative_ltv", "mrr_by_country", "quarantine_rows", "payment_retry_outcomes"],
)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.payment_status_by_month(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<sub_id:string,tx_date:string,status:string>" in plan
    plan = _plan(jobs.subscription_status_snapshot(spark, data_dir("sf0.001")))
    assert "amount" in plan
    plan = _plan(jobs.customer_months(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,company_name:string,country:string,signup_date:string>" in plan


def test_dedup_limits_each_group_before_the_shuffle(spark):
    plan = jobs.dedup_transactions(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
    assert "Partial" in plan and "Final" in plan


def test_dropped_rows_sort_no_group_in_one_task(spark):
    assert "Window" not in _plan(jobs.dedup_dropped_rows(spark, data_dir("sf0.001")))


def test_saving_returns_freed_driver_memory(spark):
    """Native memory that the driver no longer uses must not pile up while a job saves its intermediates."""
    jvm = spark.sparkContext._jvm

    def resident_mb() -> float:
        with open(f"/proc/{jvm.java.lang.ProcessHandle.current().pid()}/status") as status:
            return next(int(line.split()[1]) for line in status if line.startswith("VmRSS")) / 1024

    with Scratch(spark, "freed_memory") as scratch:
        scratch.save(spark.range(10), "first")
        buffers = [jvm.java.util.zip.Deflater() for _ in range(3000)]  # each takes memory outside the heap
        for buffer in buffers[:-1]:
            buffer.end()
        held = resident_mb()
        scratch.save(spark.range(10), "second")
        assert resident_mb() < held - 100
