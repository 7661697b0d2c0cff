"""Exact search for the largest inner products with KD-trees, one per shard.

A tree splits its vectors at the median of the widest dimension until few are left, and keeps the
tight bounding box of each leaf. No vector in a box can score higher against a query than the sum over
dimensions of the better of its two bounds. Leaves are visited from the highest bound down, until
the bound falls below the k-th score found so far.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vectors import Search, matrix, search_shards, usable

LEAF = 256


class KdTree:
    """Leaves of a KD-tree over the rows of `points`, with tight boxes."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points = points
        self.leaves: list[np.ndarray] = []
        left = [np.arange(len(points))]
        while left:
            rows = left.pop()
            if len(rows) <= leaf:
                self.leaves.append(rows)
                continue
            part = points[rows]
            wide = int(np.argmax(part.max(0) - part.min(0)))
            order = np.argpartition(part[:, wide], len(rows) // 2)
            left += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low = np.stack([points[r].min(0) for r in self.leaves])
        self.high = np.stack([points[r].max(0) for r in self.leaves])

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's k best rows; unused places have the lowest score.

        Ties go to the smaller id; the row whose id is the query's `own` is left out.
        """
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        visit = np.argsort(-bound, axis=1, kind="stable")
        worst = np.iinfo(np.int64).min
        best = np.full((len(queries), k), float(worst))
        best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = visit[active, turn]
            active = active[(go := bound[active, leaf] >= best[active, -1])]  # a tie may have a smaller id
            leaf = leaf[go]
            if not len(active):
                break
            for one in np.unique(leaf):
                asked, rows = active[leaf == one], self.leaves[one]
                scores = queries[asked] @ self.points[rows].T
                scores[own[asked][:, None] == ids[rows][None, :]] = worst
                every = np.concatenate([best[asked], scores], axis=1)
                every_id = np.concatenate([best_id[asked], np.broadcast_to(ids[rows], scores.shape)], axis=1)
                order = np.lexsort((every_id, -every), axis=1)[:, :k]
                best[asked] = np.take_along_axis(every, order, 1)
                best_id[asked] = np.take_along_axis(every_id, order, 1)
        return best_id, best


def exact_neighbours(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product for each query.

    `vectors` has (vec_id, embedding) with whole numbers small enough for exact doubles (products and
    sums below 2**53); `is_query` picks the queries. Every other vector is a candidate. Vectors
    that are null or hold null or non-finite numbers take no part. With fewer candidates than k, all
    are returned. Rows that share a vec_id are never each other's neighbours.
    """

    def index(shard: pa.Table) -> Search:
        tree, ids = KdTree(matrix(shard)), shard["vec_id"].to_numpy()

        def search(queries: pa.Table) -> pa.Table:
            own = queries["vec_id"].to_numpy()
            found, score = tree.search(matrix(queries), own, ids, k)
            real = score > np.iinfo(np.int64).min
            return pa.table({"query_id": np.repeat(own, k).reshape(found.shape)[real], "vec_id": found[real], "score": score[real].astype(np.int64)})

        return search

    return search_shards(usable(vectors), F.expr(is_query), k, index, "query_id long, vec_id long, score long")


def quantised_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, each number first turned into floor(64 * x)."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(x * 64)).cast("double"))
    return exact_neighbours(vectors.select("vec_id", whole.alias("embedding")), "vec_id % 20 = 0")
