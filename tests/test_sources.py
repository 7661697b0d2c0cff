"""Reading raw exports: declared all-string schemas, no inference, errors on bad files."""

from __future__ import annotations

import pytest
from conftest import data_dir

from ledgerline.schemas import RAW_TRANSACTIONS
from ledgerline.sources import raw as sources
from ledgerline.sources.raw import RawSchemaError, load_raw, raw_row_counts, read_raw_table


def test_row_counts_include_repeats_and_nulls(spark):
    raw = load_raw(spark, data_dir("odd"))
    counts = {r.table_name: r.row_count for r in raw_row_counts(raw).collect()}
    assert counts == {
        "raw_customers": raw.customers.count(),
        "raw_subscriptions": raw.subscriptions.count(),
        "raw_transactions": raw.transactions.count(),
    }
    assert raw.transactions.schema == RAW_TRANSACTIONS


def test_missing_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "no_status")
    spark.createDataFrame([("t1", "s1", "2026-01-01")], "tx_id string, sub_id string, tx_date string").write.parquet(path)
    with pytest.raises(RawSchemaError, match="status"):
        read_raw_table(spark, path, "raw_transactions")


def test_mistyped_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "typed_date")
    spark.sql(
        "SELECT 't1' AS tx_id, 's1' AS sub_id, DATE'2026-01-01' AS tx_date, 'Success' AS status"
    ).write.parquet(path)
    with pytest.raises(RawSchemaError, match="tx_date"):
        read_raw_table(spark, path, "raw_transactions")


def test_raw_tables_from_the_catalog(spark, tmp_path):
    from ledgerline.sources.raw import load_raw_tables

    raw = load_raw(spark, data_dir("sf0.001"))
    spark.sql("CREATE DATABASE IF NOT EXISTS crm_exports")
    for name, df in raw.by_name().items():
        df.withColumn("extra", df[df.columns[0]]).write.mode("overwrite").option(
            "path", str(tmp_path / name)
        ).saveAsTable(f"crm_exports.{name}")
    from_catalog = load_raw_tables(spark, "crm_exports")
    assert from_catalog.transactions.columns == RAW_TRANSACTIONS.names
    assert from_catalog.transactions.count() == raw.transactions.count()


def test_large_exports_raise_the_number_of_shuffle_partitions(spark, monkeypatch):
    before = spark.conf.get(sources.FIRST_PARTITIONS, None)
    try:
        for size, expected in ((4000 << 20, "250"), (1 << 20, "250"), (8000 << 20, "500")):
            monkeypatch.setattr(sources, "stored_bytes", lambda df, size=size: size)
            sources.size_shuffles(spark.range(1))
            assert spark.conf.get(sources.FIRST_PARTITIONS) == expected
    finally:
        spark.conf.unset(sources.FIRST_PARTITIONS)
        if before:
            spark.conf.set(sources.FIRST_PARTITIONS, before)


def test_reading_an_export_limits_what_a_task_takes_in(spark, tmp_path):
    before = {name: spark.conf.get(name) for name in sources.TASK_SIZES}
    files, merged = sources.TASK_SIZES
    path = str(tmp_path / "raw_transactions.parquet")
    spark.createDataFrame([("t", "s", "2024-01-01", "Success")], RAW_TRANSACTIONS).write.parquet(path)
    try:
        for given, expected in (("128MB", 16 << 20), ("1g", 16 << 20), ("4m", 4 << 20), ("65536", 1 << 16)):
            spark.conf.set(files, given)
            spark.conf.set(merged, given)
            read_raw_table(spark, path, "raw_transactions")
            assert [sources._bytes(spark.conf.get(name)) for name in (files, merged)] == [expected] * 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
