"""Gaps-and-islands numbering that stays balanced when one key holds many rows.

Rows of a key, in a given order, form islands: a row opens a new island when its
start lies beyond the reach of every earlier row of the key. A plain window per key
would sort all rows of a key in one task. Here the rows are range-partitioned by
(key, order), so a key with very many rows spans several consecutive blocks. The
reach of earlier blocks comes from a running maximum over per-block maxima (one row
per key and block), each block then numbers its rows in its own window, and island
numbers are offset by the openings of the blocks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.storage import materialize


def number_islands(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    start: Column,
    reach: Column,
    blocks: int | None = None,
) -> DataFrame:
    """``df`` with ``_island``: the island number of each row within its key (from 1).

    ``order`` sorts a key's rows; ``start`` is compared with the greatest ``reach``
    of the rows before it. Blocks come from a range partitioning into ``blocks``
    partitions (the session's shuffle partitions by default); the blocked rows are
    written once so that every later step sees the same blocks.
    """
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select("*", start.alias("_start"), reach.alias("_reach"))
    ranged = rows.repartitionByRange(n, F.col(key), *order)
    blocked = materialize(ranged.withColumn("_block", F.spark_partition_id()), "island_blocks")

    per_block = blocked.groupBy(key, "_block").agg(F.max("_reach").alias("_block_reach"))
    earlier_blocks = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    reach_before = per_block.select(
        key, "_block", F.max("_block_reach").over(earlier_blocks).alias("_reach_before")
    )
    in_block = Window.partitionBy(key, "_block").orderBy(*order)
    prior = F.greatest(
        F.col("_reach_before"),
        F.max("_reach").over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
    )
    opened = blocked.join(reach_before, [key, "_block"]).withColumn(
        "_opens", (prior.isNull() | (F.col("_start") > prior)).cast("int")
    )
    opens_per_block = opened.groupBy(key, "_block").agg(F.sum("_opens").alias("_block_opens"))
    offsets = opens_per_block.select(
        key,
        "_block",
        F.coalesce(F.sum("_block_opens").over(earlier_blocks), F.lit(0)).alias("_offset"),
    )
    running = F.sum("_opens").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        opened.join(offsets, [key, "_block"])
        .withColumn("_island", F.col("_offset") + running)
        .drop("_start", "_reach", "_block", "_reach_before", "_opens", "_offset")
    )
