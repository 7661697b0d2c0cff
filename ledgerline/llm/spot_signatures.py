"""Fingerprints of documents from chains of content words that follow common words.

Running prose is full of common words, while menus, lists and other page furniture hardly have any. A
signature is a common word with the next content words after it, so it marks a spot of the prose itself,
and a document's fingerprint is the set of its signatures. Fingerprints are compared by the share of
signatures that two sets have in common. Sets whose sizes differ too much can't be alike and are never compared.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish. They begin signatures and take no other part in them.
COMMON_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine er für im ist mit nicht sich und von zu "
    "au aux avec dans de du elle en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y"
).split()
#: Content words in a signature, and how many words after the common word they may come from.
CHAIN, REACH = 2, 8
#: Documents from this likeness on are near duplicates.
NEAR = 0.8


def with_signatures(texts: DataFrame, text: str = "text", name: str = "signatures") -> DataFrame:
    """``texts`` with the fingerprint of each text: its different signatures as 32-bit numbers in ascending order.

    Words are runs of letters and digits in any case. Equal texts have equal fingerprints. A text without a
    common word that is followed by enough content words is marked by its single words; null and empty texts
    and those without words have no signatures.
    """
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")

    def number(words: Column) -> Column:
        return F.crc32(words.cast("binary"))

    def spot(word: Column, at: Column) -> Column:
        following = F.slice("_words", at + 2, F.lit(REACH))
        chain = F.slice(F.filter(following, lambda w: ~w.isin(COMMON_WORDS)), 1, CHAIN)
        return F.when(word.isin(COMMON_WORDS), F.concat_ws(" ", word, chain))

    # Each step is a column of its own, as an expression inside another would be computed for every word.
    worded = texts.withColumn("_words", F.filter(split, lambda w: w != ""))
    spotted = worded.withColumn("_spots", F.filter(F.transform("_words", spot), lambda s: s.isNotNull() & s.contains(" ")))
    marks = F.when(F.size("_spots") > 0, F.col("_spots")).otherwise(F.col("_words"))
    return spotted.withColumn(name, F.array_sort(F.array_distinct(F.transform(marks, number)))).drop("_words", "_spots")


def likeness(one: str | Column, other: str | Column, least: float = 0.0) -> Column:
    """Shared signatures over all signatures of two fingerprints, from 0 to 1; two empty ones are alike.

    0 without comparing them where their sizes alone rule out ``least``.
    """
    a, b = F.size(one), F.size(other)
    shared = F.size(F.array_intersect(one, other))
    possible = F.least(a, b) >= F.greatest(a, b) * least
    return F.when(F.greatest(a, b) == 0, 1.0).when(possible, shared / (a + b - shared)).otherwise(0.0)


def near_documents(queries: DataFrame, documents: DataFrame, least: float = NEAR) -> DataFrame:
    """(query_id, doc_id, likeness): the documents that are at least ``least`` like each query, both (doc_id, signatures).

    Fingerprints are partitioned by size, so that a query meets only its own partition and those beside it. Two sets
    as alike as asked share one of the first signatures of both, in any fixed order; only pairs that do
    are compared. Documents without signatures, and rows without a doc_id, match nothing. A query doesn't match itself.
    """

    def first_signatures(rows: DataFrame) -> DataFrame:
        size = F.size("signatures")
        first = F.slice("signatures", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
        part = F.floor(F.log(size) / -math.log(least) + 1e-9) if least < 1 else size
        return rows.where((size > 0) & F.col("doc_id").isNotNull()).select("doc_id", "signatures", part.alias("part"), F.explode(first).alias("mark"))

    asked = first_signatures(queries).select(
        F.col("doc_id").alias("query_id"), F.col("signatures").alias("asked"), "mark", F.explode(F.array(*[F.col("part") + d for d in (-1, 0, 1)])).alias("part")
    )
    held = first_signatures(documents)
    met = asked.join(held, ["part", "mark"]).where("query_id <> doc_id")
    alike = met.withColumn("likeness", likeness("asked", "signatures", least)).where(F.col("likeness") >= least)
    return alike.select("query_id", "doc_id", "likeness").distinct()
