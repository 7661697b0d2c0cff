"""Ordered listings: the row order itself is the result."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir

from ledgerline.operators import payments
from ledgerline.plans import jobs


def _key(values):
    # NULLs sort after every value.
    return tuple((v is None, v if v is not None else "") for v in values)


def test_transactions_listing_is_sorted_with_nulls_last(spark):
    rows = jobs.ordered_listing(spark, data_dir("odd")).collect()
    keys = [_key((r.sub_id, r.tx_date or dt.date.min, r.tx_id)) if r.tx_date else _key((r.sub_id, None, r.tx_id)) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == jobs.dedup_transactions(spark, data_dir("odd")).count()


def test_issue_and_mart_listings(spark):
    w = jobs.Warehouse.load(spark, data_dir("sf0.001"))
    issues = payments.ordered_listing(w.issue_log(), "dq_issues").collect()
    keys = [_key((r.issue_type, r.sub_id)) for r in issues]
    assert keys == sorted(keys)
    mart_rows = payments.ordered_listing(w.mart(), "dm_sales_performance").collect()
    assert [r.sub_id for r in mart_rows] == sorted(r.sub_id for r in mart_rows)
