"""Connected components of a graph in Spark, by contracting it in tasks and between them.

Each task replaces the edges it holds by stars: its nodes hang on the smallest one that its own edges
reach. A round then brings together the stars a node has in different tasks, hangs them on the smallest,
and lets every node skip to its parent's parent. A hub has at most one edge per task after the first step,
stars never outgrow the nodes of a task, and the rounds grow with the logarithm of the graph.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.plans.storage import Scratch

#: Edges that a task contracts at once, and about as many as it gets.
TASK_EDGES = 1 << 20


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component) for every node of edges (a, b); the component is its smallest node.

    Edges may repeat, point either way or at their own node; no null ends. Nodes without an edge don't
    appear. The result is kept in `scratch` under a name that starts with `name`.
    """
    kind = edges.schema["a"].dataType.simpleString()

    def save(frame: DataFrame, name: str) -> tuple[DataFrame, Row]:
        kept = scratch.save(frame.mapInArrow(_stars, f"a {kind}, b {kind}"), name)
        return kept, kept.agg(F.count("*").alias("edges"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    (now, found), at, state = save(edges.select("a", "b").where("a <> b"), f"{name}-0"), 0, None
    while found != state and found["edges"]:
        state, before, at = found, f"{name}-{at}", at + 1
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, found["edges"] // TASK_EDGES)
        now, found = save(_hang(now).coalesce(tasks), f"{name}-{at}")
        scratch.drop(before)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _hang(stars: DataFrame) -> DataFrame:
    """Hang each node, and all it hung on, on the parent of the smallest of these."""
    nodes = stars.groupBy("a").agg(F.collect_set("b").alias("_over")).select("a", "_over", F.array_min("_over").alias("_least"))
    moved = nodes.select(F.explode(F.array_union(F.array("a"), F.array_remove("_over", F.col("_least")))).alias("a"), "_least")
    # Keys in a struct make Spark shuffle both sides anew, so that it can split the rows of a large star.
    parents = nodes.select(F.struct(F.col("a").alias("_least")).alias("_key"), F.col("_least").alias("_top"))
    return moved.join(parents, F.struct("_least") == F.col("_key"), "left").select("a", F.coalesce("_top", "_least").alias("b"))


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (node, smallest node that it reaches), for runs of at most about `TASK_EDGES` edges."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TASK_EDGES:
            yield _contracted(held)
            held = []
    if held:
        yield _contracted(held)


def _contracted(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ends = pa.concat_arrays([b.column(i) for i in (0, 1) for b in batches])
    place = pc.rank(ends, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    node, first = np.unique(place, return_index=True)
    root = smallest_reached(*np.split(place, 2), len(node))
    hung = np.flatnonzero(root != node)
    return pa.RecordBatch.from_arrays([ends.take(pa.array(first[hung])), ends.take(pa.array(first[root[hung]]))], names=["a", "b"])


def smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest one that edges between a[i] and b[i] connect it with."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while not np.array_equal(up := root[root], root):
            root = up
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root
