"""Warehouse jobs: validated refresh, lenient refresh with quarantine, rebuild, the mart
view, retention of old runs, clustered table layouts and the issue-log history.

Every refresh is a run with a folder and a key of its own. Each warehouse table keeps its runs as
partitions, and the names that readers use are views of the current run: the latest one entered in
``published_runs``. That entry is a single change of the catalog, made when everything is
written, so all tables and the mart view become current together. A run that stops midway changes
nothing, runs that overlap don't touch each other's files, and no query sees two runs at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.periods import date_value, timestamp_lit, timestamp_value
from ledgerline.operators import checks, cleaning, lifetime, mart, quality, revenue, violations
from ledgerline.plans.storage import default_warehouse_root, delete_folder, list_folders
from ledgerline.schemas import CUSTOMERS, ISSUES, QUARANTINE, SUBSCRIPTIONS, TRANSACTIONS
from ledgerline.sources.raw import RawTables, stored_bytes

TABLES = {
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "transactions_clean": TRANSACTIONS,
    "dq_issues": ISSUES,
}
QUARANTINE_TABLE = "quarantine"
MART_VIEW = "dm_sales_performance"

PUBLISHED = "published_runs"

#: Run folders that this process has made. Clean-ups delete no others.
_OWN_FOLDERS: set[str] = set()


class WarehouseValidationError(ValueError):
    """The raw exports hold keys or values a strict load cannot accept."""


@dataclass
class RefreshResult:
    """What a refresh wrote, plus the two reports it returns."""

    row_counts: DataFrame
    mrr: DataFrame
    ltv: DataFrame


@dataclass(frozen=True)
class Layout:
    """A warehouse schema in the catalog and the folder its tables are stored in."""

    schema: str
    root: str

    @classmethod
    def default(cls, spark: SparkSession, schema: str = "dwh", root: str | None = None) -> "Layout":
        return cls(schema, root or default_warehouse_root(spark, schema))

    def table(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def runs(self, name: str) -> str:
        """The catalog table that holds all runs of a warehouse table."""
        return self.table(f"{name}_runs")

    def run_folder(self, run_ts=None) -> str:
        """A new folder for the tables that one run writes. Its name is the run's key: keys sort by run_ts, then by start."""
        started = timestamp_value(None)
        folder = f"{self.root}/runs/{run_key(run_ts)}-{run_key(started)}-{uuid.uuid4().hex[:8]}"
        _OWN_FOLDERS.add(folder)
        return folder


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def write_table(spark: SparkSession, folder: str, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Write a table's rows under a run's folder, typed by its schema, and read them back."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(f"{folder}/{name}")
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def _register(spark: SparkSession, layout: Layout, name: str, columns: T.StructType, key: str, folder: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layout.runs(name)} ({_ddl(columns)}, `run_key` string) "
        f"USING parquet PARTITIONED BY (run_key) LOCATION '{layout.location(name)}'"
    )
    spark.sql(f"ALTER TABLE {layout.runs(name)} ADD PARTITION (run_key = '{key}') LOCATION '{folder}/{name}'")


def publish_run(spark: SparkSession, layout: Layout, folder: str, run_ts, tables: dict[str, T.StructType], as_of=None, drop: bool = False) -> DataFrame:
    """Make a fully written run the current one and return the mart view.

    Only one step, a new partition of ``published_runs``, changes what readers see. A run is current
    while no run with a later run_ts, or a later start at the same run_ts, has been published. With
    ``drop``, views are defined anew and earlier runs leave the catalog once the new one is current.
    """
    key = folder.rsplit("/", 1)[1]
    published = layout.table(PUBLISHED)
    entry = spark.range(1).select(timestamp_lit(run_ts).alias("run_ts"), F.lit(folder).alias("folder"), F.lit(",".join(tables)).alias("tables"))
    entry.coalesce(1).write.parquet(f"{folder}/{PUBLISHED}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layout.schema}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {published} (run_ts timestamp, folder string, tables string, run_key string) "
        f"USING parquet PARTITIONED BY (run_key) LOCATION '{layout.location(PUBLISHED)}'"
    )
    how = "CREATE OR REPLACE VIEW" if drop else "CREATE VIEW IF NOT EXISTS"
    for name, schema in tables.items():
        _register(spark, layout, name, schema, key, folder)
        columns = ", ".join(f"`{f.name}`" for f in schema.fields)
        spark.sql(
            f"{how} {layout.table(name)} AS SELECT {columns} FROM {layout.runs(name)} "
            f"WHERE run_key = (SELECT max(run_key) FROM {published})"
        )
    view = publish_mart_view(spark, layout, as_of)
    spark.sql(f"ALTER TABLE {published} ADD PARTITION (run_key = '{key}') LOCATION '{folder}/{PUBLISHED}'")
    if drop:
        for run in published_runs(spark, layout).where(F.col("run_key") < key).collect():
            _forget(spark, layout, run)
    return view


def published_runs(spark: SparkSession, layout: Layout) -> DataFrame:
    """(run_key, run_ts, folder, tables): complete runs, one row each."""
    return spark.table(layout.table(PUBLISHED)).select("run_key", "run_ts", "folder", "tables")


def current_run(spark: SparkSession, layout: Layout) -> str:
    return published_runs(spark, layout).agg(F.max("run_key")).first()[0]


def read_run(spark: SparkSession, layout: Layout, key: str) -> dict[str, DataFrame]:
    """The tables of one run, for readers that need the same run in several queries."""
    names = published_runs(spark, layout).where(F.col("run_key") == key).first()["tables"].split(",")
    return {n: spark.table(layout.runs(n)).where(F.col("run_key") == key).drop("run_key") for n in names}


def _forget(spark: SparkSession, layout: Layout, run) -> None:
    """Take a run out of the catalog: first its entry, so that no reader finds it half removed."""
    for table in [layout.table(PUBLISHED), *[layout.runs(n) for n in run["tables"].split(",")]]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (run_key = '{run['run_key']}')")


def clean_up_runs(spark: SparkSession, layout: Layout, grace: dt.timedelta = dt.timedelta(days=1), now=None) -> list[str]:
    """Remove runs that were replaced at least ``grace`` ago, and what stopped runs have left behind.

    A run is replaced at the run_ts of the next complete run; the current run always stays. A run that
    isn't complete counts as stopped once a run with a later key is, since it can't become current any more.
    Expired runs leave the catalog. Folders are deleted only if this process made them; the
    others are returned, for whoever manages the storage. A repeated clean-up changes nothing.
    """
    now = timestamp_value(now)
    runs = sorted(published_runs(spark, layout).withColumn("at", F.unix_micros("run_ts")).collect(), key=lambda r: r["run_key"])
    limit = (now - grace - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    expired = [run for run, following in zip(runs, runs[1:]) if following["at"] <= limit]
    for run in expired:
        _forget(spark, layout, run)
    complete = {run["folder"] for run in runs}
    stopped = [f for f in list_folders(spark, f"{layout.root}/runs") if f not in complete and f.rsplit("/", 1)[1] < runs[-1]["run_key"]] if runs else []
    foreign = []
    for folder in [run["folder"] for run in expired] + stopped:
        if folder in _OWN_FOLDERS:
            delete_folder(spark, folder)
            _OWN_FOLDERS.discard(folder)
        else:
            foreign.append(folder)
    return foreign


def run_row_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """(run_ts, table_name, row_count, is_current) of every run that is still readable."""
    runs = published_runs(spark, layout)
    entries = runs.select("run_key", "run_ts", F.explode(F.split("tables", ",")).alias("table_name"), (F.col("run_key") == current_run(spark, layout)).alias("is_current"))
    names = [r[0] for r in entries.select("table_name").distinct().collect()]
    counted = [spark.table(layout.runs(n)).groupBy("run_key").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(n)) for n in names]
    counts = entries.join(reduce(DataFrame.unionByName, counted), ["run_key", "table_name"], "left")
    return counts.select("run_ts", "table_name", F.coalesce("n", F.lit(0)).alias("row_count"), "is_current")


def replace_table(spark: SparkSession, layout: Layout, name: str, rows: DataFrame) -> DataFrame:
    """Replace a table that stands alone: write its rows to a new folder, then point the catalog there."""
    folder = layout.run_folder()
    write_table(spark, folder, name, rows, rows.schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layout.schema}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {layout.table(name)} ({_ddl(rows.schema)}) USING parquet LOCATION '{folder}/{name}'")
    spark.sql(f"ALTER TABLE {layout.table(name)} SET LOCATION '{folder}/{name}'")
    spark.catalog.refreshTable(layout.table(name))
    return spark.table(layout.table(name))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of written tables, read back from storage."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def validate(raw: RawTables, transactions_clean: DataFrame) -> None:
    """Raise before any write when a key or a value would break a strict load."""
    keys = violations.key_violations(raw, transactions_clean)
    casts = violations.cast_violations(raw)
    problems = []
    if keys.limit(1).count():
        problems.append("NULL or repeated keys (see key_violations)")
    if casts.limit(1).count():
        problems.append("values that cannot be typed (see cast_violations)")
    if problems:
        raise WarehouseValidationError("refusing to load: " + "; ".join(problems))


def mart_view_sql(layout: Layout, as_of=None) -> str:
    """SQL of the mart view over the written tables; today's date at each read when
    ``as_of`` is None, else fixed at creation."""
    day = "current_date()" if as_of is None else f"DATE'{date_value(as_of).isoformat()}'"
    t = layout.table
    return f"""
WITH successes AS (
  SELECT sub_id, tx_date, count(*) AS payments
  FROM {t('transactions_clean')}
  WHERE status = 'Success' AND tx_date IS NOT NULL
  GROUP BY sub_id, tx_date),
in_period AS (
  SELECT s.sub_id, sum(p.payments) AS n
  FROM successes p JOIN {t('subscriptions')} s ON s.sub_id = p.sub_id
  WHERE s.start_date <= p.tx_date AND (s.end_date IS NULL OR p.tx_date <= s.end_date)
  GROUP BY s.sub_id)
SELECT s.sub_id, c.company_name, c.country,
       CAST(datediff(coalesce(s.end_date, {day}), s.start_date) AS INT) AS subscription_duration_days,
       CAST(coalesce(n.n, 0) AS BIGINT) AS total_successful_payments
FROM {t('subscriptions')} s
LEFT JOIN {t('customers')} c ON c.customer_id = s.customer_id
LEFT JOIN in_period n ON n.sub_id = s.sub_id
"""


def publish_mart_view(spark: SparkSession, layout: Layout, as_of=None) -> DataFrame:
    """Create or replace the mart view for BI readers; it is recomputed on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {layout.table(MART_VIEW)} AS {mart_view_sql(layout, as_of)}")
    return spark.table(layout.table(MART_VIEW))


def _written(spark: SparkSession, layout: Layout) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.table(layout.table("customers")),
        spark.table(layout.table("subscriptions")),
        spark.table(layout.table("transactions_clean")),
    )


def _load(spark: SparkSession, folder: str, raw: RawTables, transactions: DataFrame, run_ts) -> dict[str, DataFrame]:
    """Write C, S and T, then the issue log computed from the written tables.

    Reading the issue rules' inputs back from storage cuts the lineage, so the
    cleaning is not recomputed for each of the four rules.
    """
    c = write_table(spark, folder, "customers", cleaning.clean_customers(raw.customers), CUSTOMERS)
    s = write_table(spark, folder, "subscriptions", cleaning.clean_subscriptions(raw.subscriptions), SUBSCRIPTIONS)
    t = write_table(spark, folder, "transactions_clean", transactions, TRANSACTIONS)
    issues = write_table(spark, folder, "dq_issues", quality.dq_issue_log(c, s, t, run_ts), ISSUES)
    return {"customers": c, "subscriptions": s, "transactions_clean": t, "dq_issues": issues}


def _result(written: dict[str, DataFrame], as_of) -> RefreshResult:
    c, s, t = (written[n] for n in ("customers", "subscriptions", "transactions_clean"))
    return RefreshResult(row_counts(written), revenue.mrr_by_month(s, as_of), lifetime.cumulative_ltv(c, s, t, as_of))


def refresh_warehouse(spark: SparkSession, raw: RawTables, layout: Layout, as_of=None, run_ts=None) -> RefreshResult:
    """The production refresh: validate, write the four tables, then switch to them and the view.

    Validation runs before anything is created or written; on a violation, or when a write
    fails, every existing table and view stays as it was. ``as_of`` and ``run_ts`` are
    read once (today and now when omitted).
    """
    as_of, run_ts = date_value(as_of), timestamp_value(run_ts)
    transactions = cleaning.dedup_transactions(raw.transactions)
    validate(raw, transactions)
    folder = layout.run_folder(run_ts)
    written = _load(spark, folder, raw, transactions, run_ts)
    publish_run(spark, layout, folder, run_ts, TABLES)
    return _result(written, as_of)


def rebuild_warehouse(
    spark: SparkSession, raw: RawTables, layout: Layout, as_of=None, run_ts=None, ordering: str = cleaning.NUMERIC
) -> RefreshResult:
    """Write the four tables anew, then drop the old tables and view and create them afresh.

    Nothing is dropped before validation and all writes have succeeded. ``ordering`` picks
    the duplicate survivor (``numeric`` or ``lexical``). Raw inputs are never dropped.
    """
    as_of, run_ts = date_value(as_of), timestamp_value(run_ts)
    transactions = cleaning.dedup_transactions(raw.transactions, ordering)
    validate(raw, transactions)
    folder = layout.run_folder(run_ts)
    written = _load(spark, folder, raw, transactions, run_ts)
    publish_run(spark, layout, folder, run_ts, TABLES, drop=True)
    return _result(written, as_of)


def refresh_with_quarantine(spark: SparkSession, raw: RawTables, layout: Layout, as_of=None, run_ts=None) -> RefreshResult:
    """The at-scale refresh: load what is valid and set bad rows aside, never failing.

    Replaces the four tables and the quarantine table (rows left out or altered by
    the lenient load, with the reason) and publishes the mart view.
    """
    as_of, run_ts = date_value(as_of), timestamp_value(run_ts)
    folder = layout.run_folder(run_ts)
    written = _load(spark, folder, raw, cleaning.dedup_transactions(raw.transactions), run_ts)
    rejected = violations.quarantine_rows(raw, written["transactions_clean"])
    written[QUARANTINE_TABLE] = write_table(spark, folder, QUARANTINE_TABLE, rejected, QUARANTINE)
    publish_run(spark, layout, folder, run_ts, {**TABLES, QUARANTINE_TABLE: QUARANTINE})
    return _result(written, as_of)


def qa_from_tables(spark: SparkSession, layout: Layout, as_of=None) -> DataFrame:
    """The six checks and the verdict, computed from the written tables and view."""
    as_of = date_value(as_of)
    tables = read_run(spark, layout, current_run(spark, layout))
    c, s, t, issues = (tables[n] for n in TABLES)
    mart_df = mart.sales_performance_mart(c, s, t, as_of)
    return checks.qa_report(
        [
            checks.qa_no_duplicate_groups(t),
            checks.qa_issue_types_present(issues),
            checks.qa_one_row_per_subscription(mart_df),
            checks.qa_mrr_value_present(revenue.mrr_by_month(s, as_of)),
            checks.qa_payment_count(mart_df),
            checks.qa_ltv_non_decreasing(lifetime.cumulative_ltv(c, s, t, as_of, lifetime.AMORTIZED)),
        ]
    )


def write_clustered_table(
    df: DataFrame,
    layout: Layout,
    name: str,
    bucket_by: str | None = None,
    buckets: int = 0,
    sort_by: tuple[str, ...] = (),
    partition_by: tuple[str, ...] = (),
) -> None:
    """Replace one catalog table, laid out for its joins and filters.

    ``bucket_by`` with ``buckets`` hashes rows into a fixed number of files per
    partition, so joins between tables bucketed alike on the key need no shuffle;
    ``sort_by`` orders rows within each bucket, so range filters skip row groups;
    ``partition_by`` splits the table into folders, so filters on it prune whole
    partitions. The layout changes no value. Rows go to a new folder, and the table takes its
    name only when all are written, so a stopped run leaves the old table as it was.
    """
    spark = df.sparkSession
    if bucket_by:
        df = df.repartition(buckets, bucket_by)  # one task, and so one sorted file, for each bucket
    folder = layout.run_folder()
    writer = df.write.format("parquet").option("path", f"{folder}/{name}")
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    fresh = layout.table(f"{name}_{uuid.uuid4().hex[:8]}")
    writer.saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {layout.table(name)}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {layout.table(name)}")


#: Size of the raw export behind one bucket. Cleaned payments take about as much room as delivered ones, and
#: some ten times that in the memory of the task that sorts a bucket.
BUCKET_BYTES = 32 << 20


def bucket_count(largest: DataFrame) -> int:
    """Buckets that keep each file of the largest table near ``BUCKET_BYTES``.

    A power of two: tables written with different counts still join without a shuffle, as Spark
    can read several buckets as one.
    """
    return 1 << max(0, (stored_bytes(largest) - 1) // BUCKET_BYTES).bit_length()


def write_clustered(
    spark: SparkSession,
    raw: RawTables,
    layout: Layout,
    buckets: int | None = None,
    run_ts=None,
) -> DataFrame:
    """Store the warehouse tables laid out for their joins and filters.

    Subscriptions and payments are bucketed by sub_id into the same number of
    buckets, so joining them needs no shuffle; payments are sorted by tx_date
    within each bucket; customers are bucketed by customer_id; the issue log is
    partitioned by issue_type, so reading one rule's issues prunes the others.
    The number of buckets follows the size of the payments export unless given.
    Returns the row counts read back.
    """
    buckets = buckets or bucket_count(raw.transactions)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layout.schema}`")
    write_clustered_table(
        cleaning.clean_customers(raw.customers), layout, "customers", "customer_id", buckets, ("customer_id",)
    )
    write_clustered_table(
        cleaning.clean_subscriptions(raw.subscriptions), layout, "subscriptions", "sub_id", buckets, ("sub_id",)
    )
    write_clustered_table(
        cleaning.dedup_transactions(raw.transactions), layout, "transactions_clean", "sub_id", buckets, ("tx_date",)
    )
    c, s, t = _written(spark, layout)
    write_clustered_table(quality.dq_issue_log(c, s, t, run_ts), layout, "dq_issues", partition_by=("issue_type",))
    return row_counts({n: spark.table(layout.table(n)) for n in TABLES})


def run_key(run_ts) -> str:
    """Partition value of one run's slice: its UTC instant, sortable as text."""
    return timestamp_value(run_ts).strftime("%Y%m%dT%H%M%S%fZ")


def append_issue_history(spark: SparkSession, layout: Layout, issues: DataFrame, run_ts, table: str = "dq_issue_history") -> None:
    """Write one run's issue log as its own slice of the history table.

    The history is partitioned by the run's time; a repeated run overwrites only
    its own slice (a static-partition ``INSERT OVERWRITE``), other runs' slices are
    left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layout.schema}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layout.table(table)} ({_ddl(ISSUES)}, `run_key` string) "
        f"USING parquet PARTITIONED BY (run_key) LOCATION '{layout.location(table)}'"
    )
    view = f"_issue_slice_{run_key(run_ts)}"
    issues.select(*[F.col(f.name).cast(f.dataType) for f in ISSUES.fields]).withColumn(
        "created_at", timestamp_lit(run_ts)
    ).createOrReplaceTempView(view)
    cols = ", ".join(f"`{f.name}`" for f in ISSUES.fields)
    spark.sql(
        f"INSERT OVERWRITE TABLE {layout.table(table)} PARTITION (run_key = '{run_key(run_ts)}') "
        f"SELECT {cols} FROM `{view}`"
    )
    spark.catalog.dropTempView(view)


def read_issue_history(spark: SparkSession, layout: Layout, table: str = "dq_issue_history") -> DataFrame:
    return spark.table(layout.table(table)).select(*[f.name for f in ISSUES.fields])
