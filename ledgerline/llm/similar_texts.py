"""N-gram Jaccard join: documents whose sets of word shingles overlap by a given percentage.

The join is exact. Its steps keep dissimilar documents apart before any pair is looked at:

1. Texts with equal sets form a class, and only its smallest document goes on.
2. Two similar sets must share one of their first few tokens in any fixed order. Documents that share
   such a token are routed into one cell. The order puts rare tokens first, so few are shared by chance.
   Cells of very many documents are split by set size, as similar sets have similar sizes.
3. In each cell a signature tree finds the links. Cells of any size are cut into blocks: each block is
   first joined with one hub block, which links up groups of near copies at linear cost; then whatever
   isn't in the cell's largest group is joined with all its blocks.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.components import connected_components
from ledgerline.llm.batches import binary_lists, pack, slices, unpack
from ledgerline.llm.id_filter import id_filter, passes
from ledgerline.llm.signature_tree import SignatureTree
from ledgerline.llm.words import mix, split_words, window_hashes, word_hashes
from ledgerline.plans.storage import Scratch

#: Documents in a block of a cell.
BLOCK = 512
#: A token in more than this share of the documents comes last in the order. The list of such tokens
#: has at most (mean set size / share) entries, whatever the number of documents.
COMMON = 0.005
#: Tokens of the corpus for each bucket in which documents' tokens meet.
BUCKET_TOKENS = 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, one text after another, and how many each has.

    A text with fewer than `width` words has the whole sequence as its one shingle; one without words
    has none.
    """
    words = split_words(texts, lower=True)
    hashes, counts = word_hashes(words), words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    tokens = window_hashes(hashes, width)
    inside = text[: len(tokens)] == text[width - 1 :]
    tokens, owner = tokens[inside], text[: len(tokens)][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = [window_hashes(hashes[words.first[i] : words.first[i + 1]], int(counts[i]), seed=int(counts[i]))[0] for i in short]
    tokens, owner = np.concatenate([tokens, np.array(whole, dtype=np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], np.bincount(owner[new], minlength=len(counts))


def similar_classes(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for documents (doc_id, text).

    Two documents link when 100 * intersection >= percent * union of their shingle sets; component_id
    is the smallest doc_id that links reach, itself included. A document without words (null, empty or
    white space) links with none. Rows that share a doc_id count as one node; rows without one are left out.
    """
    scratch = Scratch(documents.sparkSession, "similar_texts")
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    first = scratch.save(_summaries(documents, width), "summaries")
    sets = first.where("token IS NULL")
    equal = ["n_shingles", "sum1", "sum2"]
    classes = sets.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("head"))
    members = scratch.save(sets.select("doc_id", *equal).join(classes, equal, "left").select("doc_id", "n_shingles", "head"), "members")
    size = sets.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    often = first.where("token IS NOT NULL").groupBy("token").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > COMMON * size[0])
    common = np.sort(often.toArrow()["token"].to_numpy().view(np.uint64))

    routes = scratch.save(_routes(documents, common, int(size[1]), width, percent), "routes")
    scratch.release_shuffles()
    hubs = routes.groupBy("token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last")).where("hub < _last").select("token", "hub")
    shared = routes.join(hubs, "token").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    heads = members.where("doc_id = head").groupBy(F.col("doc_id").alias("id")).agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    cells = connected_components(shared, scratch, "cells").join(heads, "id")

    links = _cell_links(documents, cells, scratch, width, percent)
    same = members.where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    reached = connected_components(links.unionByName(same), scratch, "components")
    scratch.release_shuffles()
    return members.join(reached, members["doc_id"] == reached["id"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _summaries(documents: DataFrame, width: int) -> DataFrame:
    """Each document's set size and two sums that tell its set, and tokens that are common.

    A token that more than COMMON of all documents have is as common in some batch of them, so
    batches report only those (as rows with a token, counted in n_shingles).
    """

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, sizes = shingle_sets(batch.column("text"), width)
            ends = np.cumsum(sizes)
            sums = [np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(tokens + np.uint64(c)))]) for c in (0x14057B7EF767814F, 0x5851F42D4C957F2D)]
            sums = [pa.array((t[ends] - t[ends - sizes]).view(np.int64)) for t in sums]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *sums, pa.nulls(len(sizes), pa.int64())], names=names)
            token, n = np.unique(tokens, return_counts=True)
            often = n > max(2, COMMON * batch.num_rows)
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(n[often]), none, none, pa.array(token[often].view(np.int64))], names=names)

    names = ["doc_id", "n_shingles", "sum1", "sum2", "token"]
    return documents.mapInArrow(summarise, ", ".join(f"{n} long" for n in names))


def _routes(documents: DataFrame, common: np.ndarray, total: int, width: int, percent: int) -> DataFrame:
    """(doc_id, token): the tokens by which similar documents are sure to meet.

    The order of tokens is: those with a small hash, rarest first; other tokens; common ones. Of n
    tokens the first n - ceil(percent * n / 100) + 1 are a document's prefix, and two similar
    documents share one of them. Tokens that no other document has fill most prefixes, and lead
    nowhere. To find them, documents send their tokens with a small hash, and more only where those
    don't fill the prefix, packed by bucket. Equal sets in one batch are sent once.
    """
    reach = np.uint64(min(0.9, 2.2 * (1 - percent / 100)) * 2**64)
    buckets = max(1, total // BUCKET_TOKENS)
    late = documents.sparkSession.sparkContext.broadcast(common)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, sizes = shingle_sets(batch.column("text"), width)
            ends = np.cumsum(sizes)
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(tokens))])
            new = np.zeros(len(sizes), dtype=bool)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            by_id = np.argsort(ids, kind="stable")
            new[by_id[np.unique(np.stack([sizes, (sums[ends] - sums[ends - sizes]).view(np.int64)])[:, by_id], axis=1, return_index=True)[1]]] = True
            prefix = sizes - -(-percent * sizes // 100) + (sizes > 0)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.where(np.isin(tokens, late.value), 2, (tokens >= reach).astype(np.int64))
            order = np.lexsort((rank, owner))  # stable, so by hash within a rank
            tokens, rank = tokens[order], rank[order]
            sent = np.maximum(np.bincount(owner[rank == 0], minlength=len(sizes)), prefix)
            keep = (np.arange(len(tokens)) - np.repeat(ends - sizes, sizes) < np.repeat(sent, sizes)) & np.repeat(new, sizes)
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            # Common tokens are known to be shared: they needn't meet in one bucket.
            bucket = np.where(rank == 2, buckets + owner % buckets, (mix(tokens) % np.uint64(buckets)).astype(np.int64))
            order = np.argsort(bucket, kind="stable")
            at = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
            columns = (tokens, ids[owner], (sent - prefix)[owner].astype(np.int32), rank.astype(np.int8))
            packed = [[pack(c[order[a:b]]) for a, b in zip(at, at[1:])] for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order[at[:-1]]]), *[pa.array(p, pa.binary()) for p in packed]], names=["bucket", "token", "doc_id", "spare", "rank"])

    def meet(table: pa.Table) -> pa.Table:
        token, ids, spare, rank = (np.concatenate([unpack(x, kind) for x in table[name].to_pylist()]) for name, kind in (("token", np.uint64), ("doc_id", np.int64), ("spare", np.int32), ("rank", np.int8)))
        order = np.argsort(token, kind="stable")
        at = np.flatnonzero(np.diff(token[order], prepend=~token[order[:1]]))
        n = np.zeros(len(token), dtype=np.int64)
        n[order] = np.repeat(np.diff(np.append(at, len(token))), np.diff(np.append(at, len(token))))
        keep = (n > 1) | (rank == 2)
        place = (rank.astype(np.int64) << 40) + np.where(rank == 0, n, 0)
        return pa.table({"doc_id": ids[keep], "token": token[keep].view(np.int64), "spare": spare[keep], "place": place[keep]})

    sent = documents.mapInArrow(send, "bucket long, token binary, doc_id binary, spare binary, rank binary")
    met = sent.groupBy("bucket").applyInArrow(meet, "doc_id long, token long, spare int, place long")
    own = Window.partitionBy("doc_id")
    ranked = met.withColumn("_n", F.row_number().over(own.orderBy("place", "token"))).withColumn("_shared", F.count("*").over(own))
    return ranked.where("_n <= _shared - spare").select("doc_id", "token")


def _cell_links(documents: DataFrame, cells: DataFrame, scratch: Scratch, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each cell.

    `cells` has a row per document: id, component, and the sizes of its smallest and largest set.
    """

    wanted = documents.sparkSession.sparkContext.broadcast(id_filter(cells))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(passes(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))
            if batch.num_rows:
                tokens, sizes = shingle_sets(batch.column("text"), width)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binary_lists(tokens.view(np.int64), sizes)], names=["doc_id", "tokens"])

    def joined(table: pa.Table) -> pa.Table:
        ids, cell = table["doc_id"].to_numpy(), table["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        tokens = table["tokens"].combine_chunks()
        tokens = tokens.chunk(0) if isinstance(tokens, pa.ChunkedArray) else tokens
        flat, at = tokens.values.to_numpy().view(np.uint64), tokens.offsets.to_numpy()
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            tree = SignatureTree([flat[at[i] : at[i + 1]] for i in part])
            found += [(ids[part[a]], ids[part[b]]) for a, b in tree.linking(percent)]
        return pa.table(np.array(found, dtype=np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    placed = _split_by_size(cells, percent)
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, "cell").select("doc_id", "cell", "blocks")
    payload = scratch.save(documents.mapInArrow(sets, "doc_id long, tokens array<long>").join(placed, "doc_id"), "payload")
    scratch.release_shuffles()
    # Small cells share tasks' groups, so that a group isn't made for each few documents.
    small = payload.where("blocks = 1").withColumn("_group", F.pmod(F.xxhash64("cell"), F.lit(max(1, cells.count() // BLOCK))))
    links = small.groupBy("_group").applyInArrow(joined, "a long, b long")

    large = payload.where("blocks > 1").withColumn("_block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    with_hub = large.withColumn("_with", F.when(F.col("_block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("_block"))).withColumn("_with", F.explode("_with"))
    links = scratch.save(links.unionByName(with_hub.groupBy("cell", "_with").applyInArrow(joined, "a long, b long")), "links")
    if large.isEmpty():
        return links

    reached = connected_components(links, scratch, "reached")
    groups = large.select("doc_id", "cell", "blocks").join(reached, large["doc_id"] == reached["id"], "left").select("doc_id", "cell", "blocks", F.coalesce("component", "doc_id").alias("group"))
    counts = groups.groupBy("cell", "group").count()
    largest = counts.groupBy("cell").agg(F.max(F.struct("count", "group")).alias("_top")).select("cell", F.col("_top.group").alias("group"))
    rest = groups.join(largest, ["cell", "group"], "left_anti").select("doc_id", "cell")
    amount = rest.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_parts"))
    each = large.join(amount, "cell")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), "_parts").cast("int")
    left = each.join(rest, ["doc_id", "cell"], "left_semi").withColumn("_part", part).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    right = each.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).withColumn("_with", F.col("_block"))
    pairs = left.unionByName(right).groupBy("cell", "_part", "_with").applyInArrow(joined, "a long, b long")
    return links.unionByName(scratch.save(pairs, "more_links"))


def _split_by_size(cells: DataFrame, percent: int) -> DataFrame:
    """(doc_id, cell): components as cells, those of more than a block split into bands of set sizes.

    The sizes of similar sets differ by a factor of 100 / percent at most. Bands are that wide, and a
    document is in its own band and the next one, so two similar documents meet in at least one.
    """
    width = math.log(100 / min(percent, 99)) * (1 + 1e-9)  # a little wider, against rounding
    low, high = (F.floor(F.log(F.col(c)) / F.lit(width)) for c in ("low", "high"))
    amounts = cells.groupBy("component").agg(F.count("*").alias("_n"))
    bands = F.when(F.col("_n") > BLOCK, F.sequence(low, high + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    banded = cells.join(amounts, "component").select(F.col("id").alias("doc_id"), "component", F.explode(bands).alias("_band"))
    return banded.select("doc_id", F.xxhash64("component", "_band").alias("cell"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles overlap by at least 90 %."""
    return similar_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
