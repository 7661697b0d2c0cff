"""Incremental upkeep of the deduplicated payments table.

The table holds candidates: merging a batch appends the batch's own survivors, and reading keeps the
best candidate of each (sub_id, tx_date, status) group. A merge therefore costs as much as its batch,
whatever the size of the table, and never deletes or rewrites a file, so a stop at any point loses
nothing. The survivor of a group is the minimum of a total order: a repeated batch, the rest of
a stopped one or any split of the input gives the table ``dedup_transactions`` would build in one pass.

Files are partitioned by payment month (``tx_month``, 'none' for payments without a date), so a filter
on ``tx_date`` skips most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.functions.periods import month_start
from ledgerline.operators.cleaning import NUMERIC, dedup_transactions, keep_survivors
from ledgerline.schemas import TRANSACTIONS

MONTH_KEY = "tx_month"


def month_key(tx_date) -> F.Column:
    """Partition value of a payment: its month as yyyy-MM, or 'none' without a date."""
    return F.coalesce(F.date_format(month_start(tx_date), "yyyy-MM"), F.lit("none"))


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The Parquet files under ``path``, or an empty table before the first write."""
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema_ddl)


def read_transactions_table(spark: SparkSession, path: str, ordering: str = NUMERIC) -> DataFrame:
    """The deduplicated payments: the best candidate of each group."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTIONS.fields)
    candidates = read_or_empty(spark, path, columns).select(*TRANSACTIONS.names)
    return keep_survivors(candidates, ordering)


def _append(payments: DataFrame, path: str) -> None:
    by_month = payments.withColumn(MONTH_KEY, month_key(F.col("tx_date")))
    by_month.hint("rebalance", F.col(MONTH_KEY)).write.mode("append").partitionBy(MONTH_KEY).parquet(path)


def merge_transactions_batch(spark: SparkSession, batch_raw: DataFrame, path: str, ordering: str = NUMERIC) -> None:
    """Upsert one batch of raw payments into the table at ``path``."""
    _append(dedup_transactions(batch_raw, ordering), path)


def compact_transactions(spark: SparkSession, path: str, new_path: str, ordering: str = NUMERIC) -> None:
    """Write the table to a new folder with one candidate per group, for later merges to go on from."""
    _append(read_transactions_table(spark, path, ordering), new_path)


def committed_batches(spark: SparkSession, log_path: str, batch_ids: list[str]) -> set[str]:
    """Those of ``batch_ids`` that the merge log (one row per batch) records as merged."""
    log = read_or_empty(spark, log_path, "batch_id string")
    return {r.batch_id for r in log.where(F.col("batch_id").isin(batch_ids)).distinct().collect()}


def merge_batches(
    spark: SparkSession,
    batches: list[tuple[str, DataFrame]],
    path: str,
    log_path: str | None = None,
    ordering: str = NUMERIC,
) -> DataFrame:
    """Merge batches in order, skipping those the log records as merged.

    After each merge the batch id is appended to the log, so a job stopped midway
    resumes with the next batch; a batch merged twice changes nothing either way.
    """
    log_path = log_path or path + "_log"
    done = committed_batches(spark, log_path, [batch_id for batch_id, _ in batches])
    for batch_id, batch in batches:
        if batch_id in done:
            continue
        merge_transactions_batch(spark, batch, path, ordering)
        spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(log_path)
        done.add(batch_id)
    return read_transactions_table(spark, path, ordering)
