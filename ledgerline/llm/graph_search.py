"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Each shard's graph is a few flat arrays of neighbour numbers, one per layer. Sparse upper layers lead
a search near its goal, the full bottom layer finishes it. Vectors are inserted in batches that
search the graph built so far, and queries walk the graph together, so numpy does the work. Shards'
results are merged into each query's best.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vectors import Search, matrix, search_shards, usable

#: Neighbours of a vector in the bottom layer, half as many above; candidates kept while building and searching.
DEGREE, BUILD_WIDTH, SEARCH_WIDTH = 32, 64, 192
_STEP, _BATCH = 4, 512


class SmallWorldGraph:
    """A graph over distinct `points`, searched by inner product."""

    def __init__(self, points: np.ndarray, degree: int = DEGREE, seed: int = 7):
        norms = np.einsum("ij,ij->i", points, points)
        top = max(float(norms.max()), 1e-30)
        # One more dimension makes all vectors equally long and leaves inner products with queries as they are.
        self.points = np.concatenate([points, np.sqrt(np.maximum(top - norms, 0))[:, None]], axis=1).astype(np.float32) / np.float32(top**0.5)
        n = len(points)
        level = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(degree / 2)).astype(int)
        self.start = np.array([int(np.argmax(level))])
        self.layers: list[np.ndarray] = []
        for at in range(int(level.max()), -1, -1):
            rows = np.flatnonzero(level >= at)
            self._build(rows[np.argsort(-level[rows], kind="stable")], degree if at == 0 else degree // 2)

    def _build(self, rows: np.ndarray, degree: int) -> None:
        """Add a layer over `rows`, those of upper layers first."""
        links = np.full((len(self.points), degree), -1, dtype=np.int32)
        self.layers.append(links)
        done = 1
        while done < len(rows):
            new = rows[done : done + min(_BATCH, max(32, done))]
            near, _ = self.walk(self.points[new], BUILD_WIDTH)
            mates = np.argsort(-(self.points[new] @ self.points[new].T), axis=1)[:, : degree // 2 + 1]
            near = np.concatenate([near, new[mates]], axis=1)
            links[new] = self._spread(new, near, degree)
            back, to = np.repeat(new, degree), links[new].ravel()
            back, to = back[to >= 0], to[to >= 0]
            order = np.argsort(to, kind="stable")
            back, to = back[order], to[order]
            who, at, count = np.unique(to, return_index=True, return_counts=True)
            place = np.arange(len(to)) - np.repeat(at, count)
            wider = np.full((len(who), int(min(count.max(), 2 * degree))), -1, dtype=np.int32)
            fits = place < wider.shape[1]
            wider[np.repeat(np.arange(len(who)), count)[fits], place[fits]] = back[fits]
            links[who] = self._spread(who, np.concatenate([links[who], wider], axis=1), degree)
            done += len(new)

    def _spread(self, rows: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
        """Choose neighbours in different directions: each closer to its row than to those chosen before."""
        out = np.full((len(rows), degree), -1, dtype=np.int32)
        for lo in range(0, len(rows), 128):
            part, own = near[lo : lo + 128], rows[lo : lo + 128]
            found = self.points[part]
            score = np.einsum("ijk,ik->ij", found, self.points[own])
            score[(part < 0) | (part == own[:, None])] = -np.inf
            order = np.argsort(-score, axis=1, kind="stable")
            part, score = np.take_along_axis(part, order, 1), np.take_along_axis(score, order, 1)
            found = np.take_along_axis(found, order[:, :, None], 1)
            between = found @ found.transpose(0, 2, 1)
            chosen = np.zeros(part.shape, dtype=bool)
            closest = np.full(part.shape, -np.inf, dtype=np.float32)
            for j in range(part.shape[1]):
                chosen[:, j] = (score[:, j] > closest[:, j]) & (score[:, j] > -np.inf)
                closest = np.where(chosen[:, j, None], np.maximum(closest, between[:, j]), closest)
            again = np.zeros(part.shape, dtype=bool)  # equal entries score equally, so they are neighbours in the order
            again[:, 1:] = part[:, 1:] == part[:, :-1]
            rest = np.where(chosen, 0, 1) + np.where(again | (score == -np.inf), 2, 0)
            first = np.argsort(rest, axis=1, kind="stable")[:, :degree]
            picked = np.where(np.take_along_axis(rest, first, 1) < 2, np.take_along_axis(part, first, 1), -1)
            out[lo : lo + 128, : picked.shape[1]] = picked
        return out

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> tuple[np.ndarray, np.ndarray]:
        """About the `width` best rows for each query, best first, -1 where there are fewer; and how good they are."""
        longer = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
        parts = [self.walk(longer[lo : lo + _BATCH], width) for lo in range(0, len(queries), _BATCH)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Walk all layers built so far from the top."""
        near = np.repeat(self.start[None, :], len(queries), axis=0)
        for links in self.layers[:-1]:
            near, _ = self._walk_layer(links, queries, near, 8)
        return self._walk_layer(self.layers[-1], queries, near, width)

    def _walk_layer(self, links: np.ndarray, queries: np.ndarray, near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        seen = np.zeros((n, len(self.points) + 1), dtype=bool)  # the last place is that of -1
        seen[:, -1] = True
        ids, score = np.full((n, width), -1, dtype=np.int64), np.full((n, width), -np.inf, dtype=np.float32)
        near = near[:, :width]
        ids[:, : near.shape[1]] = near
        score[:, : near.shape[1]] = np.where(near >= 0, np.einsum("ijk,ik->ij", self.points[near], queries), -np.inf)
        np.put_along_axis(seen, near, True, 1)
        opened = ids < 0
        active = np.arange(n)
        while len(active):
            turn = np.argsort(np.where(opened[active], np.inf, -score[active]), axis=1, kind="stable")[:, :_STEP]
            fresh = ~np.take_along_axis(opened[active], turn, 1)
            more = fresh.any(axis=1)
            active, turn, fresh = active[more], turn[more], fresh[more]
            if not len(active):
                break
            opened[active[:, None], turn] = True
            found = links[np.where(fresh, ids[active[:, None], turn], 0)].astype(np.int64)
            found[~fresh] = -1
            found = np.sort(found.reshape(len(active), -1), axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[active[:, None], found]] = -1
            seen[active[:, None], found] = True
            gain = np.einsum("ijk,ik->ij", self.points[found], queries[active])
            gain[found < 0] = -np.inf
            every, every_id = np.concatenate([score[active], gain], axis=1), np.concatenate([ids[active], found], axis=1)
            every_open = np.concatenate([opened[active], found < 0], axis=1)
            keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
            score[active], ids[active], opened[active] = (np.take_along_axis(x, keep, 1) for x in (every, every_id, every_open))
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)


def near_neighbours(vectors: DataFrame, is_query: str, k: int = 20, width: int = SEARCH_WIDTH) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k vectors with the largest inner product for each query.

    `vectors` has (vec_id, embedding), `is_query` picks the queries; every other vector is a candidate.
    All vectors are indexed. Scores are exact, in double precision; ties go to the smaller vec_id.
    Vectors that are null, empty or zero, or hold null or non-finite numbers, take no part. Equal
    vectors are one node of the graph, so any number of copies can't hide other neighbours.
    """

    def index(shard: pa.Table) -> Search:
        every, ids = matrix(shard), shard["vec_id"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        points, node = np.unique(every[by_id], axis=0, return_inverse=True)
        order = np.argsort(node.ravel(), kind="stable")
        members, count = ids[by_id][order], np.bincount(node.ravel(), minlength=len(points))
        first = np.cumsum(count) - count
        graph = SmallWorldGraph(points)

        def search(queries: pa.Table) -> pa.Table:
            asked, own = matrix(queries), queries["vec_id"].to_numpy()
            found, _ = graph.search(asked, max(width, k))
            found = found[:, : k + 1]
            at = np.repeat(np.arange(len(asked)), found.shape[1])[found.ravel() >= 0]
            found = found[found >= 0]
            score = np.einsum("ij,ij->i", asked[at], points[found])
            copies = np.minimum(count[found], k + 1)  # of equal vectors only the smallest ids can be among the best
            place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            at, vec_id, score = np.repeat(at, copies), members[np.repeat(first[found], copies) + place], np.repeat(score, copies)
            other = vec_id != own[at]
            at, vec_id, score = at[other], vec_id[other], score[other]
            order = np.lexsort((vec_id, -score, at))
            order = order[np.arange(len(at)) - np.searchsorted(at[order], at[order]) < k]
            return pa.table({"query_id": own[at[order]], "vec_id": vec_id[order], "score": score[order]})

        return search

    return search_shards(usable(vectors, allow_zero=False), F.expr(is_query), k, index, "query_id long, vec_id long, score double")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return near_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")
