"""Streaming jobs: files arrive in waves, the job restarts, results equal the batch reports."""

from __future__ import annotations

import pytest
from compare import normalized
from conftest import data_dir
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, lifetime, quality, revenue
from ledgerline.schemas import RAW_SUBSCRIPTIONS
from ledgerline.sources.raw import load_raw
from ledgerline.streaming import jobs as streams


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def _waves(spark, df, incoming, run, parts=4):
    """Land ``parts`` random slices as separate files, running the job after each
    half and once more with nothing new."""
    sliced = df.withColumn("_p", F.floor(F.rand(seed=11) * parts))
    for i in range(parts):
        sliced.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(incoming)
        if i in (parts // 2 - 1, parts - 1):
            run()
    run()


@pytest.fixture(scope="module")
def raw(spark):
    return load_raw(spark, data_dir("odd"))


def test_ingest_lands_every_row_once(spark, tmp_path, raw):
    incoming, landing, ckpt = (str(tmp_path / d) for d in ("in", "land", "ckpt"))
    _waves(spark, raw.transactions, incoming, lambda: streams.ingest_raw_transactions(spark, incoming, landing, ckpt, 1))
    assert _rows(spark.read.parquet(landing)) == _rows(raw.transactions)


def test_dedup_stream_equals_batch_dedup(spark, tmp_path, raw):
    incoming, table, ckpt = (str(tmp_path / d) for d in ("in", "t", "ckpt"))
    _waves(spark, raw.transactions, incoming, lambda: streams.maintain_transactions_clean(spark, incoming, table, ckpt, 1))
    assert _rows(streams.read_transactions(spark, table)) == _rows(cleaning.dedup_transactions(raw.transactions))


def test_success_counts_stream(spark, tmp_path, raw):
    incoming, table, ckpt = (str(tmp_path / d) for d in ("in", "c", "ckpt"))
    _waves(spark, raw.transactions, incoming, lambda: streams.success_counts_by_month(spark, incoming, table, ckpt, 1))
    t = cleaning.dedup_transactions(raw.transactions)
    expected = (
        t.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
        .groupBy(F.trunc("tx_date", "month").alias("month_start"))
        .count()
    )
    assert _rows(streams.read_success_counts(spark, table)) == _rows(expected)


def test_success_counts_keep_no_keys_in_memory(spark, tmp_path):
    incoming, table, ckpt = (str(tmp_path / d) for d in ("in", "c", "ckpt"))
    waves = ([("a", "m1", "2024-01-05"), ("b", None, "2024-01-05")], [("c", " m1", "2024-01-05"), ("d", None, "2024-01-05"), ("e", "m1", "2024-02-05"), ("f", "m2", "2024-01-06")])
    for wave, expected in zip(waves, ({1: 2}, {1: 3, 2: 1})):
        spark.createDataFrame([(*row, "Success") for row in wave], "tx_id string, sub_id string, tx_date string, status string").write.mode("append").parquet(incoming)
        streams.success_counts_by_month(spark, incoming, table, ckpt)
        assert {r.month_start.month: r.successes for r in streams.read_success_counts(spark, table).collect()} == expected
    assert not (tmp_path / "ckpt" / "state").exists()


def test_issue_stream_withdraws_and_matches_batch(spark, tmp_path, raw):
    incoming, tx, issues, ckpt = (str(tmp_path / d) for d in ("in", "t", "i", "ckpt"))
    subs = cleaning.clean_subscriptions(raw.subscriptions).checkpoint(eager=True)
    _waves(
        spark, raw.transactions, incoming,
        lambda: streams.transaction_issue_stream(spark, incoming, subs, tx, issues, ckpt, 1),
    )
    t = cleaning.dedup_transactions(raw.transactions)
    expected = quality.dq_tx_missing_subscription(t, subs).unionByName(quality.dq_tx_outside_period(t, subs))
    assert _rows(streams.read_issue_table(spark, issues)) == _rows(expected)


def test_subscription_mrr_stream_withdraws_conflicting_keys(spark, tmp_path, raw):
    incoming, totals, ckpt = (str(tmp_path / d) for d in ("in", "m", "ckpt"))
    _waves(spark, raw.subscriptions, incoming, lambda: streams.subscription_mrr_stream(spark, incoming, totals, ckpt, 1))
    s = cleaning.clean_subscriptions(raw.subscriptions)
    for day in ("2026-06-30", "2022-01-15"):
        assert _rows(streams.read_mrr(spark, totals, day)) == _rows(revenue.mrr_by_month(s, day))


def test_subscription_mrr_stream_compares_batches_without_state(spark, tmp_path):
    incoming, totals, ckpt = (str(tmp_path / d) for d in ("in", "m", "ckpt"))
    once, other = ("s1", "c1", "Monthly", "2024-01-05", "2024-01-20", "10"), ("s1", "c1", "Monthly", "2024-01-05", "2024-01-20", "11")
    second = ("s2", None, "Monthly", "2024-01-01", "2024-01-31", "5")
    for rows, expected in (([once, once], [10]), ([once, second], [15]), ([other], [5]), ([once, other], [5])):
        spark.createDataFrame(rows, RAW_SUBSCRIPTIONS).write.mode("append").parquet(incoming)
        streams.subscription_mrr_stream(spark, incoming, totals, ckpt)
        assert [r.mrr for r in streams.read_mrr(spark, totals, "2024-06-30").collect() if r.mrr] == expected
    assert not (tmp_path / "ckpt" / "state").exists()


def test_a_repeated_batch_starts_from_the_version_before_it(spark, tmp_path):
    path = str(tmp_path / "v")
    for epoch, value in ((0, 1), (1, 2), (1, 3)):
        streams.write_version(spark.createDataFrame([(value,)], "v int"), path, epoch)
    (tmp_path / "v" / "epoch=2").mkdir()  # a version that was never finished
    assert [r.v for r in streams.read_version(spark, path, "v int").collect()] == [3]
    assert [r.v for r in streams.read_version(spark, path, "v int", before=1).collect()] == [1]


def test_monthly_successes_helper_counts_per_month(spark, raw):
    t = cleaning.dedup_transactions(raw.transactions)
    per_month = lifetime.successful_payments_by_month(t).agg(F.sum("payments")).collect()[0][0]
    assert per_month == t.where((F.col("status") == "Success") & F.col("tx_date").isNotNull()).count()
