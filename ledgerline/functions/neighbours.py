"""The last known value before each row, also where one key holds very many rows.

A plain window per key sorts all rows of the key in one task. Here rows are range-partitioned by
(key, order), so a large key spans several blocks. Each block finds the values inside it, and the
first rows of a block take theirs from the blocks before, which are one row per key and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.storage import materialize


def with_value_before(df: DataFrame, key: str, order: str, value: Column, name: str, blocks: int | None = None) -> DataFrame:
    """``df`` with ``name``: the non-NULL ``value`` of the nearest earlier row of the same key.

    ``order`` is a column without ties among a key's rows that have a value. NULL where no earlier
    row has one. NULL keys form one group.
    """
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_value", value).repartitionByRange(n, key, order)
    blocked = materialize(ranged.withColumn("_block", F.spark_partition_id()), "ordered_blocks")

    last = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order)))
    per_block = blocked.groupBy(key, "_block").agg(last.alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        F.col(key).alias("_key"), F.col("_block").alias("_in"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried")
    ).where(F.col("_carried").isNotNull())

    own = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = blocked.withColumn("_inside", F.last("_value", ignorenulls=True).over(own))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_in"))
    return inside.join(carried, same, "left").select(*df.columns, F.coalesce("_inside", "_carried").alias(name))
