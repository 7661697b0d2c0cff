"""Cleaning: trim and type the raw exports into C, S and T.

* ``clean_customers`` (C) and ``clean_subscriptions`` (S) keep one row per key. Rows
  that are identical after cleaning count once; a NULL key, or a key whose rows still
  differ, is left out (and reported by the violation operators).
* ``dedup_transactions`` (T) keeps one payment per (sub_id, tx_date, status) group:
  the lowest number formed by the digits of tx_id, then the lowest raw tx_id.
  ``dedup_transactions_lexical`` is the variant that compares tx_id as text only.

Every operator is a lazy DataFrame transformation; the key checks run as one
aggregation per table with map-side combining, so a key repeated millions of times
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import (
    id_number_order,
    is_blank,
    parse_amount,
    parse_iso_date,
    trim_spaces,
)

TX_GROUP = ["sub_id", "tx_date", "status"]
# The same group keys in the order windows sort by. Spark sorts on a binary prefix of
# the first key; ids share long common prefixes ("SB000000..."), so a leading
# sub_id makes every comparison fall back to the full row, while a leading date
# (an integer prefix) separates almost all rows at once.
TX_WINDOW_KEYS = ["tx_date", "sub_id", "status"]
NUMERIC = "numeric"
LEXICAL = "lexical"


def typed_customers(raw_customers: DataFrame) -> DataFrame:
    """Raw customers trimmed and typed, row for row (repeats and NULL keys kept)."""
    return raw_customers.select(
        trim_spaces("customer_id").alias("customer_id"),
        trim_spaces("company_name").alias("company_name"),
        trim_spaces("country").alias("country"),
        parse_iso_date("signup_date").alias("signup_date"),
    )


def subscription_columns() -> list[Column]:
    """The columns of a subscription record, trimmed and typed.

    A blank end date means the subscription is still running, so it becomes NULL;
    every other malformed date or amount also becomes NULL.
    """
    return [
        trim_spaces("sub_id").alias("sub_id"),
        trim_spaces("customer_id").alias("customer_id"),
        trim_spaces("plan_type").alias("plan_type"),
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        parse_amount("amount").alias("amount"),
    ]


def typed_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    """Raw subscriptions trimmed and typed, row for row."""
    return raw_subscriptions.select(*subscription_columns())


def key_consistency(typed: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: the smallest and largest cleaned record and whether they agree.

    A key is consistent when all of its rows are identical after cleaning. Comparing
    min and max of the record struct answers that in one grouped aggregation, without
    collecting the rows of a key; NULL fields compare equal to each other.
    """
    rest = [c for c in typed.columns if c != key]
    record = F.struct(*rest)
    return (
        typed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(record).alias("_lo"), F.max(record).alias("_hi"))
        .withColumn("consistent", F.col("_lo").eqNullSafe(F.col("_hi")))
    )


def keep_consistent(typed: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key whose rows are all identical; other keys are left out."""
    rest = [c for c in typed.columns if c != key]
    return (
        key_consistency(typed, key)
        .where("consistent")
        .select(key, *[F.col(f"_lo.{c}").alias(c) for c in rest])
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """C: one row per customer_id, with consistent records only."""
    return keep_consistent(typed_customers(raw_customers), "customer_id")


def clean_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    """S: one row per sub_id, with consistent records only."""
    return keep_consistent(typed_subscriptions(raw_subscriptions), "sub_id")


def keyed_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Raw payments with their cleaned group columns; tx_id keeps its raw text."""
    return raw_transactions.select(
        F.col("tx_id"),
        trim_spaces("sub_id").alias("sub_id"),
        parse_iso_date("tx_date").alias("tx_date"),
        trim_spaces("status").alias("status"),
    )


def survivor_order(ordering: str = NUMERIC, tx_id: str = "tx_id") -> list[Column]:
    """Sort order whose first row in a group is the surviving payment.

    ``numeric``: the whole number formed by the id's digits (ids without digits
    last), then the raw id in binary order. ``lexical``: the raw id in binary order.
    NULL ids come last in both.
    """
    raw_id = F.col(tx_id).asc_nulls_last()
    if ordering == NUMERIC:
        return [*id_number_order(F.col(tx_id)), raw_id]
    if ordering == LEXICAL:
        return [raw_id]
    raise ValueError(f"unknown duplicate ordering {ordering!r}")


def keep_survivors(payments: DataFrame, ordering: str = NUMERIC) -> DataFrame:
    """The surviving row of each (sub_id, tx_date, status) group of cleaned payments.

    A row_number window filtered to 1, which Spark plans with a group limit on both
    sides of the shuffle: each map task keeps only its best row per group, so even
    a single group holding a large share of all rows (a replayed delivery) costs
    one row per task in the exchange. Groups are keyed by the day as well as the
    subscription, so a subscription with many payments spreads over many groups.
    """
    w = Window.partitionBy(*TX_WINDOW_KEYS).orderBy(*survivor_order(ordering))
    return payments.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_transactions(raw_transactions: DataFrame, ordering: str = NUMERIC) -> DataFrame:
    """T: one payment per (sub_id, tx_date, status) group."""
    return keep_survivors(keyed_transactions(raw_transactions), ordering)


def payment_groups(raw_transactions: DataFrame) -> DataFrame:
    """The (sub_id, tx_date, status) groups of T without their tx_id.

    Reports that only count payments use this: it needs no survivor, so no id is read or sorted.
    """
    return keyed_transactions(raw_transactions).select(*TX_GROUP).distinct()


def dedup_transactions_lexical(raw_transactions: DataFrame) -> DataFrame:
    """T under the variant ordering: the lowest raw tx_id as text survives."""
    return dedup_transactions(raw_transactions, LEXICAL)


def _survivor_key(ordering: str) -> Column:
    """One value whose minimum marks a group's survivor, as ``survivor_order`` sorts."""
    number = id_number_order(F.col("tx_id")) if ordering == NUMERIC else []
    return F.struct(*number, F.col("tx_id").isNull().alias("_null_id"), F.col("tx_id"))


#: Copies of one dropped row that a single array lists.
COPIES_PER_ARRAY = 10_000


def dedup_dropped_rows(raw_transactions: DataFrame, ordering: str = NUMERIC) -> DataFrame:
    """Every raw payment that deduplication removed, with the tx_id kept in its group.

    Columns other than kept_tx_id are the dropped row's raw text. A group of n raw
    rows yields n - 1 rows. Survivors come from an aggregation with map-side combining
    and are joined back to the rows, so adaptive execution can split a huge group over
    many tasks. Identical raw rows travel as one row with a copy count; the copies are
    expanded at the end, less the one that survives.
    """
    raw_cols = ["tx_id", "sub_id", "tx_date", "status"]
    groups = [parse_iso_date("tx_date").alias("_date"), trim_spaces("sub_id").alias("_sub"), trim_spaces("status").alias("_status")]
    ties = [c for name in ("sub_id", "tx_date", "status") for c in (F.col(name).isNull(), F.col(name))]
    kept = (
        raw_transactions.groupBy(*groups)
        .agg(F.min_by(F.struct(*raw_cols), F.struct(_survivor_key(ordering), *ties)).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(F.col("_date").alias("_kept_date"), F.col("_sub").alias("_kept_sub"), F.col("_status").alias("_kept_status"), "_kept")
    )
    copies = raw_transactions.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_n")).select("*", *groups)
    same_group = [F.col(c).eqNullSafe(F.col(f"_kept{c}")) for c in ("_date", "_sub", "_status")]
    survives = F.struct(*raw_cols).eqNullSafe(F.col("_kept"))
    dropped = copies.join(kept, same_group).select(
        *raw_cols, F.col("_kept.tx_id").alias("kept_tx_id"), (F.col("_n") - survives.cast("int")).alias("_left")
    )
    return _each_copy(dropped, "_left").select(*raw_cols, "kept_tx_id")


def _each_copy(rows: DataFrame, count: str) -> DataFrame:
    """Every row as often as its ``count`` says, in lists of bounded length; not at all from 0 down."""
    lists = rows.where(F.col(count) > 0).withColumn("_before", F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(COPIES_PER_ARRAY))))
    in_list = F.least(F.lit(COPIES_PER_ARRAY), F.col(count) - F.col("_before"))
    return lists.withColumn("_copy", F.explode(F.sequence(F.lit(1), in_list))).drop("_before", "_copy")


def dropped_ids(raw_transactions: DataFrame, survivors: DataFrame) -> DataFrame:
    """The tx_id of every raw payment that is not among the ``survivors`` of deduplication, once per dropped row.

    Ids are counted in both tables, so nothing but ids is shuffled and no group is formed again.
    """
    delivered = raw_transactions.select("tx_id", F.lit(1).alias("_n"))
    kept = survivors.select("tx_id", F.lit(-1).alias("_n"))
    return _each_copy(delivered.unionByName(kept).groupBy("tx_id").agg(F.sum("_n").alias("_left")), "_left").select("tx_id")


def dedup_ordering_diff(raw_transactions: DataFrame) -> DataFrame:
    """Groups where the numeric and the lexical orderings keep different payments.

    One grouped aggregation finds both survivors: ``min_by`` over the numeric sort
    key and ``min`` over the raw id (which skips NULL ids, as NULL ids sort last).
    """
    survivors = (
        keyed_transactions(raw_transactions)
        .groupBy(*TX_GROUP)
        .agg(
            F.min_by("tx_id", _survivor_key(NUMERIC)).alias("numeric_tx_id"),
            F.min("tx_id").alias("lexical_tx_id"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return survivors.where(
        (F.col("_rows") > 1) & ~F.col("numeric_tx_id").eqNullSafe(F.col("lexical_tx_id"))
    ).select(*TX_GROUP, "numeric_tx_id", "lexical_tx_id")


def blank_end_date(raw_end_date: str | Column) -> Column:
    """An empty or all-space end date: a running subscription, not a bad value."""
    return is_blank(raw_end_date)
