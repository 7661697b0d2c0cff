"""Likely repairs of references that point at no record: the key that a mistyped id meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces


def _with_gaps(text: str) -> Column:
    """The text itself and every text that leaves out one of its code points."""
    c = F.col(text)
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), shorter))


def one_edit_apart(references: DataFrame, keys: DataFrame) -> DataFrame:
    """``references`` with every ``key`` that differs from a reference by one code point inserted, deleted or replaced.

    Two such texts have a common form once at most one code point is left out of each. Forms are
    matched by their hashes, so no reference is compared with keys that can't be meant. There are many
    times more forms than keys, which Spark doesn't foresee: the join is told to shuffle them, as it would
    otherwise collect them all to broadcast them.
    """
    left = references.select("*", F.explode(_with_gaps("reference")).alias("form")).withColumn("form", F.xxhash64("form"))
    right = keys.select("key", F.explode(_with_gaps("key")).alias("form")).withColumn("form", F.xxhash64("form"))
    return left.join(right.hint("merge"), "form").where(F.levenshtein("reference", "key") == 1).select(*references.columns, "key").distinct()


def reference_repairs(referring: DataFrame, column: str, keys: DataFrame, raw_keys: DataFrame, key: str) -> DataFrame:
    """Orphan values of ``column`` with the keys they may have meant.

    A value is an orphan when no raw record has it as its trimmed key. ``suggested_key`` is filled only
    when a single key is one edit away; ambiguous references are reported, never guessed.
    """
    held = referring.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("reference")).agg(F.count("*").alias("affected_rows"))
    known = raw_keys.select(trim_spaces(key).alias("reference")).where("reference IS NOT NULL")
    orphans = held.join(known.hint("merge"), "reference", "left_anti")
    meant = one_edit_apart(orphans, keys.select(F.col(key).alias("key"))).groupBy("reference", "affected_rows")
    return meant.agg(F.count("*").alias("candidates"), F.min("key").alias("_key")).select(
        "reference", "affected_rows", "candidates", F.when(F.col("candidates") == 1, F.col("_key")).alias("suggested_key")
    )


def orphan_reference_repairs(customers: DataFrame, subscriptions: DataFrame, transactions: DataFrame, raw_customers: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """Repairs for customers named by subscriptions and for subscriptions named by payments."""
    owners = reference_repairs(subscriptions, "customer_id", customers, raw_customers, "customer_id")
    plans = reference_repairs(transactions, "sub_id", subscriptions, raw_subscriptions, "sub_id")
    return owners.select(F.lit("subscriptions").alias("table_name"), "*").unionByName(
        plans.select(F.lit("transactions_clean").alias("table_name"), "*")
    )
