"""Reading the raw CRM and payment-provider exports with their declared all-text schemas."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import (
    RAW_CUSTOMERS,
    RAW_SCHEMAS,
    RAW_SUBSCRIPTIONS,
    RAW_TRANSACTIONS,
)


class RawSchemaError(ValueError):
    """A raw export lacks a declared column or holds it with another type."""


@dataclass(frozen=True)
class RawTables:
    """The three raw exports, untouched: all-string columns, repeats and NULLs kept."""

    customers: DataFrame
    subscriptions: DataFrame
    transactions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_customers": self.customers,
            "raw_subscriptions": self.subscriptions,
            "raw_transactions": self.transactions,
        }


def raw_table_path(source_dir: str, name: str) -> str:
    """Location of one export inside an export folder: ``<folder>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def check_raw_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless every declared column is present with string type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise RawSchemaError(f"{name}: column {field.name!r} is missing")
        if not isinstance(have[field.name], T.StringType):
            raise RawSchemaError(
                f"{name}: column {field.name!r} is {have[field.name].simpleString()}, "
                "expected string"
            )


#: Size of an export behind one partition of a scan or a shuffle. In memory its rows take some ten times that.
SHUFFLE_BYTES = 16 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: What one task reads from files, and up to what size adaptive execution merges a shuffle's partitions.
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def stored_bytes(df: DataFrame) -> int:
    """Spark's estimate of a table's size: that of its files, for an export."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def size_shuffles(export: DataFrame) -> None:
    """Let the session's shuffles start with partitions enough for an export of this size.

    A fixed number of partitions makes each task sort and hold more rows the larger the exports are.
    Adaptive execution merges partitions that turn out small, so the number is only ever raised.
    """
    conf = export.sparkSession.conf
    current = conf.get(FIRST_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")
    wanted = stored_bytes(export) // SHUFFLE_BYTES
    if wanted > int(current):
        conf.set(FIRST_PARTITIONS, str(wanted))


def _bytes(size: str) -> int:
    """The number of bytes that a Spark setting such as '64MB' or '128m' names."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([a-z]?)[a-z]*\s*", size.lower()).groups()
    return int(number) << {"": 0, "b": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}[unit]


def limit_tasks(spark: SparkSession) -> None:
    """Let each of the session's tasks take in at most ``SHUFFLE_BYTES``, from files or from a shuffle.

    With Spark's own sizes a task's rows grow with the exports up to 128 MB of packed columns, which fill
    gigabytes once they are sorted or counted. Larger exports now give more tasks, not larger ones. Sizes
    are only ever lowered.
    """
    for name in TASK_SIZES:
        if _bytes(spark.conf.get(name)) > SHUFFLE_BYTES:
            spark.conf.set(name, f"{SHUFFLE_BYTES}b")


def read_raw_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema, never inferring it.

    The file's own schema (footer metadata only) is checked first, because reading
    with a declared schema would silently turn a missing column into NULLs.
    """
    declared = RAW_SCHEMAS[name]
    check_raw_schema(spark.read.format(fmt).load(path).schema, declared, name)
    export = spark.read.format(fmt).schema(declared).load(path)
    size_shuffles(export)
    limit_tasks(spark)
    return export


def load_export(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One export of an export folder by its table name, read lazily."""
    return read_raw_table(spark, raw_table_path(source_dir, name), name, fmt)


def load_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawTables:
    """The three exports of one export folder, read lazily."""
    return RawTables(
        customers=read_raw_table(spark, raw_table_path(source_dir, "raw_customers"), "raw_customers", fmt),
        subscriptions=read_raw_table(
            spark, raw_table_path(source_dir, "raw_subscriptions"), "raw_subscriptions", fmt
        ),
        transactions=read_raw_table(
            spark, raw_table_path(source_dir, "raw_transactions"), "raw_transactions", fmt
        ),
    )


def load_raw_tables(spark: SparkSession, database: str | None = None) -> RawTables:
    """The three exports from catalog tables ``[database.]raw_customers`` and so on,
    checked against their declared schemas and projected to the declared columns."""

    def table(name: str) -> DataFrame:
        qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
        df = spark.table(qualified)
        declared = RAW_SCHEMAS[name]
        check_raw_schema(df.schema, declared, name)
        return df.select(*[F.col(f.name) for f in declared.fields])

    return RawTables(
        customers=table("raw_customers"),
        subscriptions=table("raw_subscriptions"),
        transactions=table("raw_transactions"),
    )


def raw_from_rows(
    spark: SparkSession,
    customers: Iterable[tuple] = (),
    subscriptions: Iterable[tuple] = (),
    transactions: Iterable[tuple] = (),
) -> RawTables:
    """Raw tables from literal rows, as the seed scenario of a warehouse is loaded."""
    return RawTables(
        customers=spark.createDataFrame(list(customers), RAW_CUSTOMERS),
        subscriptions=spark.createDataFrame(list(subscriptions), RAW_SUBSCRIPTIONS),
        transactions=spark.createDataFrame(list(transactions), RAW_TRANSACTIONS),
    )


def raw_row_counts(raw: RawTables) -> DataFrame:
    """One row per export with the number of rows it holds, repeats and NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in raw.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
