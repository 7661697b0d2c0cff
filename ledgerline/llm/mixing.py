"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions.

A source may be repeated a limited number of times. Its target is its weight's share of the mix;
where that exceeds the limit it is clamped, and the excess goes to the other sources in proportion
to their weights, until every target is feasible. That fixed point has a closed form over the
sources sorted by limit per weight, so no loop is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.storage import Scratch

#: A word is a longest run of characters other than space and the five control white spaces.
WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17
_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the distinct values of `source` the weights in turn, by code point, null last.

    The window spans one row per source, never the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(order) - 1
    return sources.select("source").distinct().select("source", F.get(values, rank % len(weights)).alias("weight"))


def water_fill(sources: DataFrame, total: Column | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add `target` to sources (source, weight, source_size).

    `total` is the size of the mix, by default that of all sources. Targets sum to it, unless
    repeating every source as often as allowed gives less. A source of size 0 or weight 0 gets 0.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(0.0))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("_level", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    share = F.greatest(rest, F.lit(0.0)) / F.sum("weight").over(after)
    filled = (
        sources.withColumn("_limit", F.when(F.col("weight") > 0, limit).otherwise(F.lit(0.0)))
        .withColumn("_level", level)
        .withColumn("_total", F.sum("source_size").over(everything).cast("double") if total is None else total.cast("double"))
        .withColumn("_share", F.when(F.col("weight") > 0, share))
    )
    # The water level is the share of the first source, in this order, that isn't clamped.
    water = F.min(F.when(F.col("_share") < F.col("_level"), F.struct("_level", "_share"))).over(everything)["_share"]
    target = F.when(water.isNull(), F.col("_limit")).otherwise(F.least(F.col("_limit"), water * F.col("weight")))
    return filled.select(*sources.columns, target.alias("target"))


def mix_sources(sizes: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Decide how much of each document the mix takes.

    `sizes` has (doc_id, source, size), `weights` has (source, weight) for each source. Every
    document is taken floor(target / source size) times; then documents in a seeded random order
    are taken once more until the source reaches its target, the last one only in part. The order
    depends on doc_id and seed alone, so reruns agree. No task holds a source: the order is cut
    into bins by hash, and only the bin in which the target is reached is sorted.

    Adds source_size, target and taken. Rows without a size count as 0; a source may be null;
    rows that repeat a doc_id are taken each by itself.
    """
    spark = sizes.sparkSession
    scratch = Scratch(spark, "mixing")
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    drawn = scratch.save(
        sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
        .withColumn("_draw", draw)
        .withColumn("_bin", F.shiftrightunsigned("_draw", 52).cast("int")),
        "sizes",
    )
    bins = scratch.save(drawn.groupBy("source", "_bin").agg(F.sum("size").alias("_words")), "bins")
    totals = bins.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = water_fill(totals.join(weights, totals["source"].eqNullSafe(weights["source"])).select(totals["*"], "weight"), max_epochs=max_epochs)
    targets = targets.withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("_part", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long")).drop("weight")
    upto = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = bins.withColumn("_before", F.coalesce(F.sum("_words").over(upto), F.lit(0)))
    reached = _on_source(reached, targets).where((F.col("_before") < F.col("_part")) & (F.col("_before") + F.col("_words") >= F.col("_part")))
    targets = _on_source(targets, reached.select("source", F.col("_bin").alias("_last"), "_before"), "left")
    targets = scratch.save(targets.fillna({"_last": -1, "_before": 0}), "targets")

    planned = _on_source(drawn, targets)
    whole = F.col("_whole") * F.col("size")
    result = ["doc_id", "source", "size", "source_size", "target"]
    settled = planned.where(F.col("_bin") != F.col("_last")).select(
        *result, (whole + F.when(F.col("_bin") < F.col("_last"), F.col("size")).otherwise(0)).cast("long").alias("taken")
    )
    order = Window.partitionBy("source").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_part") - F.col("_before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    last = planned.where(F.col("_bin") == F.col("_last")).select(
        *result, (whole + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken")
    )
    return settled.unionByName(last)


def _on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables on a source that may be null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1 in turn, no source more than three times."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes, cyclic_weights(documents))
