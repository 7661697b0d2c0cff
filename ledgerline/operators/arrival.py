"""Arrival-order analysis of raw payments: rows that arrive far behind the newest date.

The stored row order of an export is its arrival order. For each row, the newest
payment date among all earlier rows is a running maximum over the whole table; it is
computed in two levels so no task sees more than one block of rows: the maximum of
each block of consecutive rows, a running maximum over the (few) block maxima, and a
running maximum inside each block started from the maximum of the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import parse_iso_date

BLOCK_ROWS = 1 << 20


def with_stored_position(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_file`` and ``_row`` (the row's index inside its Parquet file).

    Files are taken in path order and rows in the order they are stored.
    """
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def late_arrivals(raw: DataFrame, days_behind: int = 30, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Raw payments dated more than ``days_behind`` days before the newest parseable
    payment date among all rows stored before them.

    ``raw`` must carry ``_file`` and ``_row`` (see ``with_stored_position``). Rows
    whose date does not parse are neither late nor part of the running maximum.
    """
    rows = raw.select(
        "tx_id",
        "sub_id",
        parse_iso_date("tx_date").alias("tx_date"),
        "_file",
        "_row",
        F.floor(F.col("_row") / F.lit(block_rows)).alias("_block"),
    )
    block_max = rows.groupBy("_file", "_block").agg(F.max("tx_date").alias("_block_max"))
    # One row per block of about a million rows: a single ordered window over them
    # stays small at any table size.
    before = block_max.select(
        "_file",
        "_block",
        F.max("_block_max")
        .over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_block"),
    )
    w = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_before_block"), F.max("tx_date").over(w))
    scored = rows.join(before, ["_file", "_block"]).select(
        "tx_id", "sub_id", "tx_date", newest.alias("_newest")
    )
    return scored.where(
        F.col("tx_date").isNotNull()
        & F.col("_newest").isNotNull()
        & (F.datediff("_newest", "tx_date") > days_behind)
    ).select("tx_id", "sub_id", "tx_date", F.datediff("_newest", "tx_date").alias("days_behind"))
