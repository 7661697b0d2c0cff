"""Shared parts of the vector searches: valid vectors, indexed shards and the final ranking."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, queries that one task puts to it, and how many of them at once.
SHARD, QUERIES, TOGETHER = 16_384, 262_144, 4_096
#: Beyond this number of tasks each searches several shards, one after another.
MOST_TASKS = 50_000

#: Finds the best vectors of an indexed shard for a table of queries.
Search = Callable[[pa.Table], pa.Table]


def usable(vectors: DataFrame, allow_zero: bool = True) -> DataFrame:
    """(vec_id, embedding as doubles) of vectors that aren't null or empty and hold only finite numbers.

    Vectors must be as long as most are; others can't be compared with them and are left out, as are rows without an id.
    """
    value = F.col("embedding").cast("array<double>")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", value.alias("embedding")).where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(~odd)
    lengths = kept.groupBy(F.size("embedding").alias("length")).count()
    kept = kept.where(F.size("embedding") == lengths.select(F.max_by("length", F.struct("count", "length"))).scalar())
    return kept if allow_zero else kept.where(F.exists("embedding", lambda x: x != 0))


def matrix(table: pa.Table, name: str = "embedding") -> np.ndarray:
    """The lists of a column as rows of a matrix."""
    column = table[name].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_shards(vectors: DataFrame, is_query: Column, k: int, build: Callable[[pa.Table], Search], result: str, seed: int = 3) -> DataFrame:
    """Index every shard with `build`, put the queries to each index, and keep each query's k best.

    Shards are dealt by a hash of vec_id, so that none is hot. A task reads a shard's vectors first, then
    streams its queries past the index. Only beyond QUERIES of them is a shard indexed again, in
    another task, which costs little next to that many searches. A query never meets itself; equal
    scores go to the smaller vec_id.
    """
    shards = max(1, -(-vectors.count() // SHARD))
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // QUERIES))

    def dealt(into: int, by: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(by)), F.lit(into))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    held = vectors.select("*", dealt(shards, seed).alias("shard"), each(blocks).alias("block"), F.lit(False).alias("asked"))
    asked = queries.select("*", each(shards).alias("shard"), dealt(blocks, seed + 1).alias("block"), F.lit(True).alias("asked"))
    rows = held.unionByName(asked).select("vec_id", "embedding", (F.col("shard") * blocks + F.col("block")).alias("part"), "asked")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, index = None, [], None
        for batch in batches:
            parts, is_asked = batch.column("part").to_numpy(), batch.column("asked").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (is_asked[1:] != is_asked[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                if lo == hi:
                    continue
                if parts[lo] != part:
                    part, shard, index = parts[lo], [], None
                if not is_asked[lo]:
                    shard.append(batch.slice(lo, hi - lo))
                    continue
                if shard:
                    index, shard = build(pa.Table.from_batches(shard)), []
                for at in range(lo, hi if index else lo, TOGETHER):
                    yield from index(pa.Table.from_batches([batch.slice(at, min(TOGETHER, hi - at))])).to_batches()

    tasks = min(shards * blocks, MOST_TASKS)
    found = rows.repartitionById(tasks, F.pmod("part", F.lit(tasks)).cast("int")).sortWithinPartitions("part", "asked").mapInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
