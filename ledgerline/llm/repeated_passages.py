"""Substring dedup by fixed-block anchors: remove passages that an earlier document already has.

A run of WINDOW words holds a whole block of BLOCK words wherever the document's blocks, which follow
one another without overlap, happen to lie. So:

1. Every document is an index of its blocks and is probed with every window of BLOCK words. Hits tell
   where it may share a passage with another document; most text has none.
2. Around the hits, every window of WINDOW words is compared in full; the smallest document that has
   it keeps it.
3. Windows that repeat join up to maximal repeats, whose words are left out.

Tasks send packed arrays, and only one copy of what repeats inside a batch, so a passage that very
many documents share doesn't weigh on one task with each of its occurrences.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import pack, slices, unpack
from ledgerline.llm.id_filter import id_filter, passes
from ledgerline.llm.words import Words, split_words, window_hashes, word_hashes
from ledgerline.plans.storage import Scratch

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
#: Bytes of text for each bucket in which windows meet.
BUCKET_BYTES = 16 << 20
_PACKED = "bucket long, key binary, doc_id binary, place binary"
_PLACES = "doc_id long, place int"


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every `width` consecutive words of one text."""
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(words.first[:-1], counts)
    key = window_hashes(word_hashes(words), width)
    inside = text[: len(key)] == text[width - 1 :]
    return key[inside], text[: len(key)][inside], place[: len(key)][inside]


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each group begins in it, and each one's length."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    at = np.flatnonzero(new)
    return order, at, np.diff(np.append(at, len(key)))


def _packed(bucket: np.ndarray, key: np.ndarray, doc_id: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    at = np.append(np.flatnonzero(np.diff(bucket[order], prepend=bucket.min() - 1)), len(order))
    columns = [pa.array([pack(c[order[a:b]]) for a, b in zip(at, at[1:])], pa.binary()) for c in (key, doc_id, place.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order[at[:-1]]]), *columns], names=["bucket", "key", "doc_id", "place"])


def _meet(sent: DataFrame, kind: type, shared: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Bring equal keys together; `shared` tells which of (key, doc_id, place) count. Gives places by document."""

    def meet(table: pa.Table) -> pa.Table:
        key, doc_id, place = (np.concatenate([unpack(x, t) for x in table[c].to_pylist()]) for c, t in (("key", kind), ("doc_id", np.int64), ("place", np.int32)))
        keep = shared(key, doc_id, place) if table["bucket"][0].as_py() >= 0 else np.ones(len(key), dtype=bool)
        return pa.table({"doc_id": doc_id[keep], "place": place[keep] >> 1})

    found = sent.groupBy("bucket").applyInArrow(meet, _PLACES)
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _anchored(documents: DataFrame, buckets: int, block: int) -> DataFrame:
    """Places where `block` words of a document are also a block of another one."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            key, text, place = _windows(split_words(batch.column("text")), block)
            if not len(key):
                continue
            doc_id, anchor = ids[text], place % block == 0
            order, at, n = _groups(key)
            near = np.minimum.reduceat(doc_id[order], at) != np.maximum.reduceat(doc_id[order], at)
            here = np.zeros(len(key), dtype=bool)
            here[order] = np.repeat(near, n)
            # What two documents of this batch share is known; one copy tells other batches of it.
            first = order[at[near]]
            anchor[first] = np.logical_or.reduceat(anchor[order], at)[near]
            go = ~here
            go[first] = True
            bucket = np.concatenate([(key[go] % np.uint64(buckets)).astype(np.int64), -1 - doc_id[here] % buckets])
            half = (key >> np.uint64(32)).astype(np.uint32)
            code = place * 2 + anchor
            yield _packed(bucket, *(np.concatenate([c[go], c[here]]) for c in (half, doc_id, code)))

    def shared(key: np.ndarray, doc_id: np.ndarray, place: np.ndarray) -> np.ndarray:
        order, at, n = _groups(key)
        anchor, ids = (place[order] & 1).astype(bool), doc_id[order]
        low = np.minimum.reduceat(np.where(anchor, ids, np.iinfo(np.int64).max), at)
        high = np.maximum.reduceat(np.where(anchor, ids, np.iinfo(np.int64).min), at)
        keep = np.zeros(len(key), dtype=bool)
        low, high = np.repeat(low, n), np.repeat(high, n)
        keep[order] = (low <= high) & ((low != ids) | (high != ids))
        return keep

    return _meet(documents.mapInArrow(send, _PACKED), np.uint32, shared)


def _repeated(hits: DataFrame, buckets: int, window: int, block: int) -> DataFrame:
    """Places of windows that a smaller document has too, for documents with the places of their hits."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            words = split_words(batch.column("text"))
            near = _covered(words, batch.column("places"), block - window, 1)
            key, text, place = _windows(words, window)
            keep = near[words.first[text] + place]
            key, doc_id, place = key[keep], ids[text[keep]], place[keep]
            if not len(key):
                continue
            order, at, n = _groups(key)
            least = np.empty_like(doc_id)
            least[order] = np.repeat(np.minimum.reduceat(doc_id[order], at), n)
            here = doc_id > least  # this batch has the smaller document
            bucket = np.where(here, -1 - doc_id % buckets, ((key >> np.uint64(7)) % np.uint64(buckets)).astype(np.int64))
            yield _packed(bucket, key, doc_id, place * 2)

    def shared(key: np.ndarray, doc_id: np.ndarray, place: np.ndarray) -> np.ndarray:
        order, at, n = _groups(key)
        keep = np.zeros(len(key), dtype=bool)
        keep[order] = doc_id[order] > np.repeat(np.minimum.reduceat(doc_id[order], at), n)
        return keep

    return _meet(hits.mapInArrow(send, _PACKED), np.uint64, shared)


def _covered(words: Words, places: pa.Array, begin: int, end: int) -> np.ndarray:
    """Which words lie between place + begin and place + end of any of their text's places."""
    counts = words.counts
    n = np.diff(places.offsets.to_numpy()) * np.asarray(places.is_valid())
    text = np.repeat(np.arange(len(counts)), n)
    at = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    change = np.zeros(len(words.begin) + 1, dtype=np.int64)
    np.add.at(change, words.first[text] + np.clip(at + begin, 0, counts[text]), 1)
    np.add.at(change, words.first[text] + np.clip(at + end, 0, counts[text]), -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for documents (doc_id, text); `text` has the kept words.

    A word goes if it lies in `window` consecutive words that also start in a document with a smaller
    doc_id. Texts are judged as given, not by what is left of others. Kept words are joined by single
    spaces. Null, empty and white texts have no words and become empty. Repeats inside one document
    stay. doc_id must tell documents apart; rows without one are left out.
    """
    scratch = Scratch(documents.sparkSession, "repeated_passages")
    block = (window + 1) // 2
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    hits = scratch.save(_anchored(documents, buckets, block), "hits")
    scratch.release_shuffles()
    repeats = scratch.save(_repeated(_with_places(documents, hits, "inner"), buckets, window, block), "repeats")
    scratch.release_shuffles()

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            gone = _covered(words, batch.column("places"), 0, window)
            left = np.flatnonzero(~gone)
            length = words.end[left] - words.begin[left] + 1
            ends = np.cumsum(length)
            source = np.arange(length.sum()) + np.repeat(words.begin[left] - ends + length, length)
            data = np.append(words.data, np.uint8(32))[source]
            data[ends - 1] = 32
            total = np.concatenate([[0], ends])[np.searchsorted(left, words.first)]
            texts = [data[a : max(a, b - 1)].tobytes().decode() for a, b in zip(total, total[1:])]
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return _with_places(documents, repeats, "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")


def _with_places(documents: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join texts with places. An inner join first leaves out most texts that have none."""
    if how == "inner":
        wanted = documents.sparkSession.sparkContext.broadcast(id_filter(places, "doc_id"))

        def possible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))

        documents = documents.mapInArrow(possible, documents.schema)
    return documents.join(places, "doc_id", how)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that an earlier document has; digest of what each text keeps."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
