"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.storage import materialize


def lower_counts(df: DataFrame, value: str, blocks: int | None = None) -> DataFrame:
    """(value, rows, lower): per distinct value its rows and the number of rows with a lower value.

    Rows are counted per value first. The values are then range-partitioned, each range adds up
    its own, and ranges are offset by those before them: one row per range.
    """
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("rows"))
    ranged = materialize(counts.repartitionByRange(n, value).withColumn("_range", F.spark_partition_id()), "value_ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum("rows").alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    own = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.coalesce(F.sum("rows").over(own), F.lit(0)))
    return inside.join(F.broadcast(offsets), "_range").select(value, "rows", (F.col("_offset") + F.col("_inside")).alias("lower"))


def score_in_parts(df: DataFrame, value: str, parts: int) -> Column:
    """A score from 1 to ``parts``: 1 + the whole part of parts * (rows with a lower value) / rows.

    Equal values score alike. Only the lowest value of each score is kept, ``parts`` values at most,
    and the rows are compared with those.
    """
    ranked = lower_counts(df, value)
    score = (F.call_function("div", F.col("lower") * parts, ranked.select(F.sum("rows")).scalar()) + 1).cast("int")
    scored = ranked.select(value, score.alias("score"))
    lowest = scored.select(F.struct(*[F.min(F.when(F.col("score") == k, F.col(value))).alias(f"from_{k}") for k in range(1, parts + 1)])).scalar()
    return F.greatest(*[F.when(lowest[f"from_{k}"] <= F.col(value), k) for k in range(1, parts + 1)])
