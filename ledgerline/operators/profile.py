"""Profile of text tables before a load: what is missing, how many values differ, what repeats most."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_blank


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of an all-text table, also when it is empty; every figure is exact.

    The table is read once. Each task counts its values before anything is shuffled, so a value that
    fills a column costs one row per task.
    """
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in table.columns])).alias("cell"))
    values = cells.groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    profile = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~present, F.col("n"))).alias("null_count"),
        F.sum(F.when(is_blank("value"), F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "value"))).alias("top"),
    )
    every = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")

    def count(c: str):
        return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)

    return every.join(profile, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        *[count(c) for c in ("row_count", "null_count", "blank_count", "distinct_values")],
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).cast("bigint").alias("top_count"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name."""
    return reduce(DataFrame.unionByName, [profile_columns(t, name) for name, t in tables.items()])
