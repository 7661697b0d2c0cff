"""The prefix tree of conversations: which openings they share, and what sharing them would save.

Two conversations are together in the tree as far as their turns are equal. Distinct conversations are
sorted by their turns and dealt into ranges. Each range holds its part of the tree as ternary search
trees over turn numbers: the next turns after a node form a binary tree, which inserting medians first
keeps balanced. A range also sees the last conversation before it and the first after it. Nodes on the
way to those exist in other ranges too, and all their figures are made to add up when they are merged.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.storage import Scratch

#: Turns of distinct conversations in a range.
RANGE_TURNS = 1 << 20
#: Bytes that stand for a turn: a digest of its role and text.
DIGEST = 16

_FIGURES = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long"


class TernaryTree:
    """Sequences of numbers with a figure for each step. Node 0 is the root and stands for no turn.

    Every list has one entry per node. ``lower`` and ``higher`` lead to siblings, ``first`` to the top of the
    node's own next turns; 0 leads nowhere.
    """

    def __init__(self) -> None:
        self.turn, self.size, self.depth, self.parent = [-1], [0], [0], [-1]
        self.first, self.lower, self.higher = [0], [0], [0]

    def _add(self, turn: int, size: int, parent: int) -> int:
        for column, value in zip((self.turn, self.size, self.depth, self.parent, self.first, self.lower, self.higher), (turn, size, self.depth[parent] + 1, parent, 0, 0, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node at the end of a sequence; nodes that are missing are made."""
        at = 0
        for turn, size in zip(turns, sizes):
            side, near, following = self.first, at, self.first[at]
            while following and self.turn[following] != turn:
                side, near = (self.lower if turn < self.turn[following] else self.higher), following
                following = side[near]
            if not following:
                following = side[near] = self._add(turn, size, at)
            at = following
        return at

    def walk(self, turns: list[int]) -> list[int]:
        """The nodes on the way along a sequence, as far as the tree goes."""
        way = [0]
        for turn in turns:
            following = self.first[way[-1]]
            while following and self.turn[following] != turn:
                following = (self.lower if turn < self.turn[following] else self.higher)[following]
            if not following:
                break
            way.append(following)
        return way


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that each comes before those of the halves beside it."""
    parts = [(0, n)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def _range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range with their figures; ids only for nodes that other ranges may have too."""
    ways, sizes = table["path"].to_pylist(), table["sizes"].to_pylist()
    convs, least, beside = (table[c].to_pylist() for c in ("n_convs", "conv_id", "beside"))
    digests = np.frombuffer(b"".join(ways), dtype=f"S{DIGEST}")
    numbers = np.unique(digests, return_inverse=True)[1].tolist()
    ends = np.cumsum([len(w) // DIGEST for w in ways]).tolist()
    turns = [numbers[a:b] for a, b in zip([0, *ends], ends)]
    own = sorted((i for i in range(len(ways)) if not beside[i]), key=lambda i: ways[i])

    tree = TernaryTree()
    last_node = {}
    for i in medians_first(len(own)):
        last_node[own[i]] = tree.insert(turns[own[i]], sizes[own[i]])
    count = len(tree.turn)
    known, extended, shared, ending = [False] * count, [False] * count, {}, [None] * count
    for i in range(len(ways)):
        if beside[i]:
            way = tree.walk(turns[i])
            digest = hashlib.md5()
            for depth, node in enumerate(way):
                digest.update(ways[i][(depth - 1) * DIGEST : depth * DIGEST] if depth else b"")
                shared[node] = digest.hexdigest()
                known[node] |= beside[i] < 0
            if beside[i] > 0 and len(way) <= len(turns[i]):
                extended[way[-1]] = True

    members, smallest = [0] * count, [None] * count
    for i, node in last_node.items():
        members[node], smallest[node], ending[node] = convs[i], least[i], hashlib.md5(ways[i]).hexdigest()
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):  # nodes come after their parents, so this is bottom-up
        if not tree.first[node] and not extended[node]:
            leaves[node] = 1
        saved[node] += (members[node] - (not known[node])) * tree.size[node]
        parent = tree.parent[node]
        if parent >= 0:
            members[parent] += members[node]
            smallest[parent] = min(s for s in (smallest[parent], smallest[node]) if s is not None)
            children[parent] += not known[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    return pa.table(
        {
            "node": pa.array([shared.get(i) for i in range(count)], pa.string()),
            "parent": pa.array([shared.get(p) for p in tree.parent], pa.string()),
            "parent_conv_id": pa.array([None if p < 0 else smallest[p] for p in tree.parent], pa.int64()),
            "sequence": pa.array(ending, pa.string()),
            "conv_id": pa.array(smallest, pa.int64()),
            "depth": pa.array(tree.depth, pa.int64()),
            "n_convs": pa.array(members, pa.int64()),
            "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves, pa.int64()),
            "saved_bytes": pa.array(saved, pa.int64()),
        }
    )


def turn_sequences(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): a conversation's turns as digests one after another, and their texts' UTF-8 bytes.

    Turns are ordered by their number, null first, then by role, size and digest. A null role or text is
    empty. Rows without a conv_id are left out, repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), F.octet_length(text).cast("long").alias("size"), digest.alias("digest"))
    told = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    told = told.select("conv_id", F.transform("turns", lambda t: F.hex(t["digest"])).alias("digests"), F.col("turns.size").alias("sizes"))
    told = told.select("conv_id", F.unhex(F.array_join("digests", "")).alias("path"), "sizes")
    if without_turns is None:
        return told
    silent = without_turns.where("conv_id IS NOT NULL").select("conv_id").distinct().join(told, "conv_id", "left_anti")
    return told.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<bigint>").alias("sizes")))


def prefix_tree(turns: DataFrame, without_turns: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree of conversations, and where each conversation ends.

    ``turns`` holds (conv_id, turn, role, text); ``without_turns`` may name conversations (conv_id) that have no
    turns, which end at the root. A node is a sequence of turns that at least one conversation begins with.
    Nodes: conv_id (the smallest that begins so), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (nodes without children in its subtree, itself included), saved_bytes (text stored once
    instead of n_convs times, summed over its subtree) and sequence (null where no conversation ends).
    Ends: (conv_id, sequence), one row per conversation. No conversations, no nodes.

    Equal conversations are one sequence from the first shuffle on, however many there are. A single
    conversation must fit into a task, at about 60 bytes a turn.
    """
    scratch = Scratch(turns.sparkSession, "conversation_trie")
    told = scratch.save(turn_sequences(turns, without_turns), "sequences")
    distinct = scratch.save(
        told.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "distinct"
    )
    total = distinct.agg(F.sum(F.size("sizes"))).first()[0] or 0
    ranged = scratch.save(distinct.repartitionByRange(1 + total // range_turns, "path").withColumn("range", F.spark_partition_id()), "ranges")

    in_order = Window.orderBy("range")  # one row per range
    edges = ranged.groupBy("range").agg(F.min("path").alias("lo"), F.max("path").alias("hi"))
    around = edges.select("range", F.lag("hi").over(in_order).alias("before"), F.lead("lo").over(in_order).alias("after"))
    beside = around.select("range", F.explode(F.array(F.struct(F.col("before").alias("path"), F.lit(-1).alias("beside")), F.struct(F.col("after").alias("path"), F.lit(1).alias("beside")))).alias("b"))
    rows = ranged.withColumn("beside", F.lit(0)).unionByName(beside.select("range", "b.*").where("path IS NOT NULL"), allowMissingColumns=True)
    kinds = "node string, parent string, parent_conv_id long, sequence string, "
    found = scratch.save(rows.groupBy("range").applyInArrow(_range_nodes, kinds + _FIGURES), "nodes")

    whole = found.where("node IS NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = scratch.save(
        found.where("node IS NOT NULL").groupBy("node").agg(F.max("parent").alias("parent"), F.max("sequence").alias("sequence"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums),
        "merged",
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence"]
    below = whole.where("parent IS NOT NULL").drop("node", "parent_conv_id").unionByName(merged.where("parent IS NOT NULL").drop("node"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        whole.where("parent IS NULL").select(*columns)
        .unionByName(below.join(parents, "parent").select(*columns))
        .unionByName(merged.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    )
    return nodes, told.select("conv_id", F.md5("path").alias("sequence"))
