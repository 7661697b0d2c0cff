"""Structured Streaming jobs over folders where raw export files arrive.

Every job reads its folder with the declared all-string schema and keeps its progress
in a checkpoint folder, so it can be stopped and restarted at any point. Sinks are
exactly-once: the Parquet file sink commits through its own log, and the
``foreachBatch`` sinks either merge idempotently (a replayed micro-batch changes
nothing) or write a result that is complete in every batch as a new version.

The jobs run with ``trigger(availableNow=True)`` by default: process what has
arrived, then stop; schedule them to run again, or pass a processing-time trigger
to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import from_twelfths, monthly_twelfths
from ledgerline.functions.periods import date_lit, month_start, totals_from_changes
from ledgerline.operators import cleaning, quality
from ledgerline.plans.incremental import merge_transactions_batch, read_or_empty, read_transactions_table
from ledgerline.plans.storage import has_file, list_folders
from ledgerline.schemas import ISSUE_COLUMNS, RAW_SCHEMAS


def raw_stream(spark: SparkSession, incoming: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw export arriving as Parquet files in ``incoming``, with its declared schema."""
    reader = spark.readStream.format("parquet").schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(incoming)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_raw_transactions(
    spark: SparkSession,
    incoming: str,
    landing: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving raw payment files to a landing table, values unchanged.

    The file sink writes each micro-batch once and records it in its log; readers
    of ``landing`` see only committed files, so a restart neither loses nor repeats
    a row.
    """
    stream = raw_stream(spark, incoming, "raw_transactions", max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", landing)
        .outputMode("append")
    )
    return _run(writer, available_now)


def maintain_transactions_clean(
    spark: SparkSession,
    incoming: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the deduplicated payments table current as raw payment files arrive.

    Each micro-batch adds its survivors; a late row simply joins its group, and readers
    of the table see a better survivor in place of the old one.
    """
    stream = raw_stream(spark, incoming, "raw_transactions", max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _epoch: merge_transactions_batch(spark, batch, table_path))
    )
    return _run(writer, available_now)


SUCCESS_COUNTS = "month_start date, successes bigint"


def success_counts_by_month(
    spark: SparkSession,
    incoming: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of deduplicated successful payments per calendar month.

    Only whether a (sub_id, day) group has a 'Success' row matters for the count. Each micro-batch stores
    the groups that no earlier one has brought, by month, and adds their number to the months' counts. It
    looks only into the months it has payments for, so late rows update past months and
    nothing is held in memory between batches. The counts after each batch, one row per month, are a
    new version of the table; a repeated batch gives the same version.
    """
    payments = cleaning.keyed_transactions(raw_stream(spark, incoming, "raw_transactions", max_files_per_trigger))
    successes = payments.where((F.col("status") == "Success") & F.col("tx_date").isNotNull())
    days = successes.select("sub_id", "tx_date", month_start("tx_date").alias("month_start"))
    stored = f"{table_path}/paid_days"

    def add(batch: DataFrame, epoch: int) -> None:
        months = [row[0] for row in batch.select("month_start").distinct().collect()]
        earlier = read_or_empty(spark, stored, "sub_id string, tx_date date, month_start date, batch bigint")
        known = earlier.where((F.col("batch") < epoch) & F.col("month_start").isin(months)).select(F.col("sub_id").alias("_sub"), F.col("tx_date").alias("_day"))
        new = batch.distinct().join(known, F.col("sub_id").eqNullSafe(F.col("_sub")) & (F.col("tx_date") == F.col("_day")), "left_anti")
        folder = f"{stored}/batch={epoch}"
        new.hint("rebalance", F.col("month_start")).write.mode("overwrite").partitionBy("month_start").parquet(folder)
        added = read_or_empty(spark, folder, "sub_id string, tx_date date, month_start date").groupBy("month_start").agg(F.count("*").alias("successes"))
        both = read_version(spark, table_path, SUCCESS_COUNTS, before=epoch).unionByName(added)
        write_version(both.groupBy("month_start").agg(F.sum("successes").alias("successes")), table_path, epoch)

    writer = days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _run(writer, available_now)


def read_success_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_version(spark, table_path, SUCCESS_COUNTS)


def transaction_issue_stream(
    spark: SparkSession,
    incoming: str,
    subscriptions: DataFrame,
    transactions_path: str,
    issues_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise payment issues as payments arrive, against a fixed subscriptions table.

    Each micro-batch adds its survivors to the deduplicated payments table and the issues
    among them to the issue table. Both rules look only at a payment's sub_id and date, so
    all payments of a duplicate group share one issue, and readers keep that of the survivor:
    an issue whose payment stops being a survivor is withdrawn.
    """

    def process(batch: DataFrame, _epoch: int) -> None:
        merge_transactions_batch(spark, batch, transactions_path)
        found = quality.classify_payments(cleaning.dedup_transactions(batch), subscriptions)
        found.where(F.col("issue_type").isNotNull()).write.mode("append").parquet(issues_path)

    stream = raw_stream(spark, incoming, "raw_transactions", max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _run(writer, available_now)


def read_issue_table(spark: SparkSession, issues_path: str) -> DataFrame:
    """The issues of surviving payments."""
    candidates = read_or_empty(
        spark, issues_path, "tx_id string, sub_id string, tx_date date, status string, issue_type string, details string"
    )
    return cleaning.keep_survivors(candidates).withColumn("customer_id", F.lit(None).cast("string")).select(*ISSUE_COLUMNS)


#: Per first and last month of subscriptions (no last month while they are open): how many there are, the sum of
#: their monthly prices in twelfths, and how many have a price.
PRICED_MONTHS = "lo date, hi date, n bigint, c12 decimal(38,2), priced bigint"


def subscription_mrr_stream(
    spark: SparkSession,
    incoming: str,
    totals_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep MRR current while subscription records arrive; ``read_mrr`` reads it for any date.

    A new record adds its price to the months it covers, and a sub_id seen again with other content is
    withdrawn, exactly as in ``clean_subscriptions``. What each batch changes is stored by sub_id, with the
    smallest and the largest record seen, and the next batch is compared with it. The sums after each batch are
    a new version of a small table, built on the version before it, so a repeated batch gives the same sums.
    """
    typed = cleaning.typed_subscriptions(raw_stream(spark, incoming, "raw_subscriptions", max_files_per_trigger))
    record = F.struct(*[c for c in typed.columns if c != "sub_id"])
    records = typed.where("sub_id IS NOT NULL").select("sub_id", record.alias("lo"), record.alias("hi"))
    kind = records.schema["lo"].dataType.simpleString()
    stored = f"{totals_path}/records"

    def add(batch: DataFrame, epoch: int) -> None:
        earlier = read_or_empty(spark, stored, f"sub_id string, lo {kind}, hi {kind}, was {kind}, batch bigint").where(F.col("batch") < epoch)
        seen = earlier.select("sub_id", "lo", "hi", F.lit(False).alias("new")).unionByName(batch.withColumn("new", F.lit(True)))
        before = [F.min(F.when(~F.col("new"), F.col("lo"))).alias("was"), F.max(F.when(~F.col("new"), F.col("hi"))).alias("was_hi")]
        keys = seen.groupBy("sub_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), *before)
        conflict = ~F.col("lo").eqNullSafe(F.col("hi"))
        changes = keys.where(F.col("was").isNull() | (F.col("was").eqNullSafe(F.col("was_hi")) & conflict)).drop("was_hi")
        folder = f"{stored}/batch={epoch}"
        changes.write.mode("overwrite").parquet(folder)
        written = spark.read.schema(changes.schema).parquet(folder)
        taken_in = written.where(F.col("was").isNull() & ~conflict).select(F.lit(1).alias("sign"), "lo.*")
        changed = taken_in.unionByName(written.where("was IS NOT NULL").select(F.lit(-1).alias("sign"), "was.*"))
        price = monthly_twelfths("amount", "plan_type")
        fresh = changed.where("start_date IS NOT NULL").select(
            month_start("start_date").alias("lo"),
            month_start("end_date").alias("hi"),
            F.col("sign").cast("bigint").alias("n"),
            (price * F.col("sign").cast("decimal(1,0)")).alias("c12"),
            F.when(F.col("amount").isNotNull(), F.col("sign")).cast("bigint").alias("priced"),
        )
        both = read_version(spark, totals_path, PRICED_MONTHS, before=epoch).unionByName(fresh)
        sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("n", "c12", "priced")]
        write_version(both.groupBy("lo", "hi").agg(*sums).where("n <> 0"), totals_path, epoch)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return _run(writer, available_now)


def read_mrr(spark: SparkSession, totals_path: str, as_of=None) -> DataFrame:
    """MRR by month from the stream's sums, as ``mrr_by_month`` gives it for all records that have arrived."""
    months = read_version(spark, totals_path, PRICED_MONTHS).withColumn("hi", F.coalesce("hi", month_start(date_lit(as_of)))).where("lo <= hi")
    starts = months.select(F.col("lo").alias("m"), F.col("n").alias("d_n"), F.col("c12").alias("d_c12"), F.col("priced").alias("d_c12_n"))
    ends = months.select(F.add_months("hi", 1).alias("m"), (-F.col("n")).alias("d_n"), (-F.col("c12")).alias("d_c12"), (-F.col("priced")).alias("d_c12_n"))
    totals = totals_from_changes(starts.unionByName(ends), [], ["c12"])
    return totals.select("month_start", F.when(F.col("c12_n") > 0, from_twelfths("c12")).alias("mrr"))


def write_version(rows: DataFrame, path: str, epoch: int) -> None:
    """Write a small result as the version of a micro-batch; earlier versions stay for those who read them."""
    rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def read_version(spark: SparkSession, path: str, schema_ddl: str, before: int | None = None) -> DataFrame:
    """The latest complete version of a small result, or the latest before a micro-batch; empty if there is none."""
    epochs = [int(folder.rsplit("=", 1)[1]) for folder in list_folders(spark, path) if "epoch=" in folder and has_file(spark, f"{folder}/_SUCCESS")]
    usable = [e for e in epochs if before is None or e < before]
    if not usable:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(f"{path}/epoch={max(usable)}")


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_transactions_table(spark, path)
