"""Warehouse jobs: repeatable refresh, refusal without side effects, view, layouts, history."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
import uuid

import pytest
from compare import normalized
from conftest import data_dir
from scenario import AS_OF, CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS, faulty_raw

from ledgerline.operators import cleaning, quality
from ledgerline.plans import incremental, jobs, warehouse
from ledgerline.plans.jobs import Warehouse
from ledgerline.sources.raw import load_raw, raw_from_rows

RUN_TS = dt.datetime(2026, 2, 18, tzinfo=dt.timezone.utc)


def _layout(spark, tmp_path, schema=None):
    schema = schema or f"w_{uuid.uuid4().hex[:8]}"
    return warehouse.Layout(schema, str(tmp_path / schema))


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def _table_rows(spark, layout, name):
    return _rows(spark.table(layout.table(name)))


def test_refresh_writes_tables_view_and_is_repeatable(spark, tmp_path):
    raw = faulty_raw(spark)
    layout = _layout(spark, tmp_path)
    result = warehouse.refresh_warehouse(spark, raw, layout, AS_OF, RUN_TS)
    counts = {r.table_name: r.row_count for r in result.row_counts.collect()}
    assert counts == {"customers": 3, "subscriptions": 6, "transactions_clean": 11, "dq_issues": 4}
    first = {n: _table_rows(spark, layout, n) for n in warehouse.TABLES}
    assert result.mrr.count() == 15 and result.ltv.count() == 15
    warehouse.refresh_warehouse(spark, raw, layout, AS_OF, RUN_TS)
    assert {n: _table_rows(spark, layout, n) for n in warehouse.TABLES} == first
    view = warehouse.publish_mart_view(spark, layout, AS_OF)
    assert _rows(view) == _rows(Warehouse(raw).mart(AS_OF))
    today_view = warehouse.publish_mart_view(spark, layout)
    assert {r.sub_id: r.subscription_duration_days for r in today_view.collect()}["m2"] == (
        dt.date.today() - dt.date(2024, 2, 10)
    ).days


def test_refused_refresh_changes_nothing(spark, tmp_path):
    good = faulty_raw(spark)
    layout = _layout(spark, tmp_path)
    warehouse.refresh_warehouse(spark, good, layout, AS_OF, RUN_TS)
    before = {n: _table_rows(spark, layout, n) for n in warehouse.TABLES}
    bad = raw_from_rows(spark, CUSTOMERS + [(" k1", "Other", "Norway", "2024-03-20")], SUBSCRIPTIONS, TRANSACTIONS)
    with pytest.raises(warehouse.WarehouseValidationError):
        warehouse.refresh_warehouse(spark, bad, layout, AS_OF, RUN_TS)
    with pytest.raises(warehouse.WarehouseValidationError):
        warehouse.rebuild_warehouse(spark, bad, layout, AS_OF, RUN_TS)
    assert {n: _table_rows(spark, layout, n) for n in warehouse.TABLES} == before
    assert spark.catalog.tableExists(f"{layout.schema}.{warehouse.MART_VIEW}")


def test_refused_refresh_creates_nothing(spark, tmp_path):
    bad = raw_from_rows(spark, CUSTOMERS, SUBSCRIPTIONS + [("m1", "k1", "Annual", "2024-04-10", None, "1")], [])
    layout = _layout(spark, tmp_path)
    with pytest.raises(warehouse.WarehouseValidationError):
        warehouse.refresh_warehouse(spark, bad, layout, AS_OF, RUN_TS)
    assert not spark.catalog.databaseExists(layout.schema)


def test_rebuild_uses_the_chosen_ordering(spark, tmp_path):
    tx = [("P-10", "m1", "2024-01-10", "Success"), ("P-9", "m1", "2024-01-10", "Success")]
    raw = raw_from_rows(spark, CUSTOMERS, SUBSCRIPTIONS, tx)
    layout = _layout(spark, tmp_path)
    warehouse.rebuild_warehouse(spark, raw, layout, AS_OF, RUN_TS, ordering="lexical")
    assert [r.tx_id for r in spark.table(layout.table("transactions_clean")).collect()] == ["P-10"]
    warehouse.rebuild_warehouse(spark, raw, layout, AS_OF, RUN_TS, ordering="numeric")
    assert [r.tx_id for r in spark.table(layout.table("transactions_clean")).collect()] == ["P-9"]
    assert spark.table(layout.table("customers")).count() == 3


def test_overlapping_refreshes_both_succeed(spark, tmp_path):
    raw = faulty_raw(spark)
    layout = _layout(spark, tmp_path)

    def refresh(_):
        result = warehouse.refresh_with_quarantine(spark, raw, layout, AS_OF, RUN_TS)
        return {r.table_name: r.row_count for r in result.row_counts.collect()}

    with ThreadPoolExecutor(3) as pool:
        counts = list(pool.map(refresh, range(3)))
    assert counts[0]["transactions_clean"] == 11 and counts[0] == counts[1] == counts[2]
    assert _rows(warehouse.publish_mart_view(spark, layout, AS_OF)) == _rows(Warehouse(raw).mart(AS_OF))


def test_refresh_that_stops_midway_changes_nothing(spark, tmp_path, monkeypatch):
    layout = _layout(spark, tmp_path)
    warehouse.refresh_warehouse(spark, faulty_raw(spark), layout, AS_OF, RUN_TS)
    before = {n: _table_rows(spark, layout, n) for n in warehouse.TABLES}

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(warehouse.quality, "dq_issue_log", stop)
    with pytest.raises(RuntimeError):
        warehouse.refresh_warehouse(spark, raw_from_rows(spark, CUSTOMERS[:1], SUBSCRIPTIONS[:1], []), layout, AS_OF, RUN_TS)
    assert {n: _table_rows(spark, layout, n) for n in warehouse.TABLES} == before


def small_raw(spark, n):
    return raw_from_rows(spark, CUSTOMERS[:n], SUBSCRIPTIONS[:n], TRANSACTIONS[:n])


def test_a_run_that_stops_while_publishing_leaves_one_complete_run(spark, tmp_path, monkeypatch):
    layout = _layout(spark, tmp_path)
    first, second = (dt.datetime(2026, 6, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    warehouse.refresh_with_quarantine(spark, small_raw(spark, 1), layout, AS_OF, first)
    names = [*warehouse.TABLES, warehouse.QUARANTINE_TABLE, warehouse.MART_VIEW]
    before = {n: _table_rows(spark, layout, n) for n in names}
    register = warehouse._register

    def stop_at_the_third(spark, layout, name, *rest):
        if name == "transactions_clean":
            raise RuntimeError("stopped")
        register(spark, layout, name, *rest)

    monkeypatch.setattr(warehouse, "_register", stop_at_the_third)
    with pytest.raises(RuntimeError):
        warehouse.refresh_with_quarantine(spark, small_raw(spark, 2), layout, AS_OF, second)
    monkeypatch.undo()
    assert {n: _table_rows(spark, layout, n) for n in names} == before
    warehouse.refresh_with_quarantine(spark, small_raw(spark, 2), layout, AS_OF, second)
    assert spark.table(layout.table("customers")).count() == 2 == spark.table(layout.table(warehouse.MART_VIEW)).count()
    assert len(os.listdir(f"{layout.root}/runs")) == 3
    assert warehouse.clean_up_runs(spark, layout, dt.timedelta(days=9), second) == []
    assert len(os.listdir(f"{layout.root}/runs")) == 2  # what the stopped run had written is gone


def test_clean_up_spares_readers_and_folders_of_others(spark, tmp_path):
    layout = _layout(spark, tmp_path)
    days = [dt.datetime(2026, 6, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    warehouse.refresh_with_quarantine(spark, small_raw(spark, 1), layout, AS_OF, days[0])
    warehouse.refresh_with_quarantine(spark, small_raw(spark, 2), layout, AS_OF, days[1])
    halfway = warehouse.read_run(spark, layout, warehouse.current_run(spark, layout))
    assert halfway["customers"].count() == 2
    warehouse.refresh_with_quarantine(spark, small_raw(spark, 1), layout, AS_OF, days[2])
    foreign = f"{layout.root}/runs/{warehouse.run_key(days[0])}-other"
    os.makedirs(foreign)
    for _ in range(2):
        assert warehouse.clean_up_runs(spark, layout, dt.timedelta(days=1), days[2]) == [foreign]
        left = {(r.run_ts.day, r.is_current) for r in warehouse.run_row_counts(spark, layout).collect()}
        assert left == {(2, False), (3, True)}
    assert os.path.isdir(foreign) and halfway["subscriptions"].count() == 2
    assert spark.table(layout.table("customers")).count() == 1


def test_clusters_are_one_file_each_in_date_order(spark, tmp_path):
    days = [("P-%d" % i, "s%d" % (i % 9), "2024-%02d-%02d" % (i * 7 % 12 + 1, i * 5 % 28 + 1), "Success") for i in range(200)]
    raw = raw_from_rows(spark, CUSTOMERS, SUBSCRIPTIONS, days)
    raw = replace(raw, transactions=raw.transactions.repartition(6))
    layout = _layout(spark, tmp_path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warehouse.write_clustered(spark, raw, layout, 3, RUN_TS)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {}
    for r in spark.table(layout.table("transactions_clean")).select("tx_date", "_metadata.file_path", "_metadata.row_index").collect():
        files.setdefault(r.file_path, []).append((r.row_index, r.tx_date))
    assert len(files) == 3
    assert all([d for _, d in sorted(rows)] == sorted(d for _, d in rows) for rows in files.values())


def test_clustered_layout_joins_without_shuffle(spark, tmp_path):
    raw = faulty_raw(spark)
    layout = _layout(spark, tmp_path)
    counts = {r.table_name: r.row_count for r in warehouse.write_clustered(spark, raw, layout, 4, RUN_TS).collect()}
    assert counts == {"customers": 3, "subscriptions": 6, "transactions_clean": 11, "dq_issues": 4}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(layout.table("transactions_clean")).join(spark.table(layout.table("subscriptions")), "sub_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    parts = spark.sql(f"SHOW PARTITIONS {layout.table('dq_issues')}").count()
    assert parts == 4


def test_issue_history_keeps_one_slice_per_run(spark, tmp_path):
    raw = faulty_raw(spark)
    w = Warehouse(raw)
    layout = _layout(spark, tmp_path)
    day1 = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)
    day2 = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    warehouse.append_issue_history(spark, layout, w.issue_log(day1), day1)
    first_slice = _rows(warehouse.read_issue_history(spark, layout))
    warehouse.append_issue_history(spark, layout, w.issue_log(day2), day2)
    warehouse.append_issue_history(spark, layout, w.issue_log(day2), day2)
    history = warehouse.read_issue_history(spark, layout)
    assert history.count() == 8
    stamps = sorted({r.created_at for r in history.collect()})
    assert stamps == [dt.datetime(2026, 6, 29), dt.datetime(2026, 6, 30)]
    early = history.where(history.created_at == dt.datetime(2026, 6, 29))
    assert _rows(early) == first_slice


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.2, 0.7], [0.33, 0.66]])
def test_incremental_merge_equals_one_pass_dedup(spark, tmp_path, cuts):
    from pyspark.sql import functions as F

    raw = load_raw(spark, data_dir("odd")).transactions
    keyed = raw.withColumn("_u", F.rand(seed=len(cuts)))
    bounds = [0.0, *cuts, 1.0]
    batches = [
        (f"b{i}", keyed.where((F.col("_u") >= lo) & (F.col("_u") < hi)).drop("_u"))
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))
    ]
    path, log = str(tmp_path / f"t{len(cuts)}"), str(tmp_path / f"log{len(cuts)}")
    incremental.merge_batches(spark, batches[:1], path, log)
    incremental.merge_transactions_batch(spark, batches[0][1], path)
    # A merge that stopped midway left some of its rows behind.
    incremental.merge_transactions_batch(spark, batches[1][1].where("status = 'Success'"), path)
    merged = incremental.merge_batches(spark, batches, path, log)
    expected = _rows(cleaning.dedup_transactions(raw))
    assert _rows(merged) == expected
    assert len(incremental.committed_batches(spark, log, [name for name, _ in batches])) == len(batches)
    incremental.compact_transactions(spark, path, path + "_compact")
    assert spark.read.parquet(path + "_compact").count() == len(expected)
    assert _rows(incremental.read_transactions_table(spark, path + "_compact")) == expected


def test_merge_reports_a_table_it_cannot_read(spark, tmp_path):
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not Parquet")  # deliberately corrupted for the test
    with pytest.raises(Exception, match="part.parquet"):
        incremental.read_transactions_table(spark, str(tmp_path / "broken")).collect()


def test_issue_log_stamp(spark):
    raw = faulty_raw(spark)
    w = Warehouse(raw)
    stamps = {r.created_at for r in quality.dq_issue_log(w.customers, w.subscriptions, w.transactions, RUN_TS).collect()}
    assert stamps == {dt.datetime(2026, 2, 18)}
    assert os.environ["TZ"] == "UTC"


def test_quarantine_counts_dropped_payments_by_id(spark):
    rows = [("P1", "m1", "2024-01-10", "Success")] * 3 + [("P2", "m1", "2024-01-10", "Success"), ("P1", "m2", "2024-01-10", "Success")]
    rows += [(None, "m3", None, None)] * 2 + [("P3", "m3", None, None)]
    payments = raw_from_rows(spark, transactions=rows).transactions
    dropped = [r.tx_id for r in cleaning.dropped_ids(payments, cleaning.dedup_transactions(payments)).collect()]
    assert sorted(dropped, key=str) == [None, None, "P1", "P1", "P2"]


def test_buckets_stay_small_enough_to_sort(monkeypatch):
    for size in (1 << 20, 640 << 20, 3840 << 20):
        monkeypatch.setattr(warehouse, "stored_bytes", lambda df, size=size: size)
        assert size / warehouse.bucket_count(None) <= 32 << 20


def test_issue_history_reads_cleaned_tables(spark, monkeypatch):
    read = []
    monkeypatch.setattr(warehouse, "append_issue_history", lambda _s, _l, issues, _t: read.extend(issues.inputFiles()))
    monkeypatch.setattr(warehouse, "read_issue_history", lambda *_: None)
    jobs.dq_issue_history_append(spark, data_dir("odd"))
    assert read and not [f for f in read if "raw_" in f]
