"""Customer accounts that likely belong to one company, found by the spelling of their company names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.components import connected_components
from ledgerline.functions.text import col
from ledgerline.plans.storage import Scratch

PIECE = 3
#: Names with up to 50 pieces are matched by two rare pieces, those with 40 or more by one. Alike names
#: differ by at most a quarter in size, so two of them always have one of the two ways in common.
SHORT, LONG = 50, 40


def plain_name(name: str | Column) -> Column:
    """The name in lower case, with single spaces between its words and none around them."""
    return F.trim(F.regexp_replace(F.lower(col(name)), r"(?U)\s+", " "))


def name_pieces(name: str | Column) -> Column:
    """The different strings of three successive code points; a shorter name is its own only piece."""
    points = F.regexp_extract_all(col(name), F.lit("(?s)."), F.lit(0))
    starts = F.sequence(F.lit(1), F.size(points) - PIECE + 1)
    cut = F.transform(starts, lambda i: F.array_join(F.slice(points, i, PIECE), ""))
    return F.array_distinct(F.when(F.size(points) >= PIECE, cut).otherwise(F.array(col(name))))


def alike_names(names: DataFrame) -> DataFrame:
    """(a, b) for every two rows of (id, pieces) that share at least four fifths of their pieces.

    Pieces are ordered by how few names hold them. Of n pieces at most a fifth may be missing from an alike name,
    so the first n/5 + 2 of both names have at least two in common. Only names with the same two rare pieces
    are compared, and the words that every other company has in its name bring nobody together.
    """
    held = names.select("id", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    spread = held.groupBy("piece").agg(F.count("*").alias("names"))
    ranked = held.join(spread, "piece").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("ranked"))
    missing = F.col("n") - F.ceil(F.col("n") * 4 / 5).cast("int")
    rare = ranked.select("id", "n", F.slice("ranked.piece", F.lit(1), missing + 2).alias("two"), F.slice("ranked.piece", F.lit(1), missing + 1).alias("one"))

    pairs = F.flatten(F.transform("two", lambda x, i: F.transform(F.slice("two", i + 2, F.size("two")), lambda y: F.xxhash64(x, y))))
    singles = F.transform("one", lambda x: F.xxhash64(x))
    none = F.array().cast("array<bigint>")
    by_two = F.when(F.col("n") <= SHORT, pairs).otherwise(none)
    by_one = F.when((F.col("n") >= LONG) | (F.col("n") == 1), singles).otherwise(none)
    marks = rare.select("id", "n", F.explode(F.concat(by_two, by_one)).alias("mark"))

    a, b = marks.select("mark", F.col("id").alias("a"), F.col("n").alias("n_a")), marks.select("mark", F.col("id").alias("b"), F.col("n").alias("n_b"))
    near_size = (F.col("n_a") * 5 >= F.col("n_b") * 4) & (F.col("n_b") * 5 >= F.col("n_a") * 4)
    met = a.join(b, "mark").where((F.col("a") < F.col("b")) & near_size).select("a", "b").distinct()
    both = met.join(names.select(F.col("id").alias("a"), F.col("pieces").alias("of_a")), "a").join(names.select(F.col("id").alias("b"), F.col("pieces").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared * 5 >= (F.size("of_a") + F.size("of_b") - shared) * 4).select("a", "b")


def duplicate_company_accounts(customers: DataFrame) -> DataFrame:
    """Accounts in groups of two or more whose company names are alike, directly or through others.

    ``account_group`` is the group's smallest customer_id and ``accounts`` its size. Case and white space
    don't matter, the country doesn't either; accounts without a company name are left out. Each distinct
    name is compared once, however many accounts have it.
    """
    scratch = Scratch(customers.sparkSession, "companies")
    named = customers.withColumn("_name", plain_name("company_name")).where("_name <> ''")
    names = scratch.save(
        named.groupBy("_name").agg(F.min("customer_id").alias("id"), F.count("*").alias("held")).withColumn("pieces", name_pieces("_name")), "names"
    )
    linked = connected_components(alike_names(names), scratch, "groups").withColumnRenamed("component", "account_group")
    grouped = names.join(linked, "id", "left").select("_name", "held", F.coalesce("account_group", "id").alias("account_group"))
    sizes = grouped.groupBy("account_group").agg(F.sum("held").alias("accounts")).where("accounts > 1")
    return named.join(grouped.join(sizes, "account_group").drop("held"), "_name").select("customer_id", "company_name", "country", "account_group", "accounts")
