"""Quality classifier: random-indexing word vectors, pooled per document, then a small neural network.

1. Every word has a fixed sparse random vector. A word's own vector is the sum of those of its
   neighbours over the whole corpus, so words used alike get alike vectors. Words share a fixed
   number of rows by hash: the table has the same size for any corpus.
2. A document is the mean and spread of its words' vectors over its whole text, with how far each
   word's vector is from the next one's, which tells repetition, and the number of words.
3. A two-layer network in numpy is fitted on labelled documents and its probabilities are
   calibrated with a temperature on labelled documents that the fit didn't see.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import binary_lists, slices
from ledgerline.llm.words import Words, mix, part_words, split_words, word_hashes
from ledgerline.plans.storage import Scratch

ROWS, DIMS, NEIGHBOURS = 1 << 15, 32, 2
#: The most labelled documents that the network is fitted on, chosen by a hash of doc_id.
FIT_ROWS = 60_000
THRESHOLD = 0.7
_POOL_BYTES = 1 << 20
_FEATURES = 2 * DIMS + 2


def _parts(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and marks of each text, and the table row of each."""
    words = part_words(split_words(texts))
    return words, (word_hashes(words) >> np.uint64(20)).astype(np.int64) % ROWS


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The table of word vectors that all texts give: ROWS x DIMS, bounded whatever the corpus."""
    code = mix(np.arange(ROWS, dtype=np.uint64))
    spots = [((code >> np.uint64(8 * k)) % np.uint64(DIMS)).astype(np.int64) for k in (0, 1)]
    signs = [1.0 - 2.0 * ((code >> np.uint64(40 + k)) & np.uint64(1)).astype(float) for k in (0, 1)]

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros(ROWS * DIMS), np.zeros(ROWS, dtype=np.int64)
        for batch in slices(batches):
            words, row = _parts(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), words.counts)
            seen += np.bincount(row, minlength=ROWS)
            for gap in range(1, NEIGHBOURS + 1):
                together = text[gap:] == text[:-gap]
                left, right = row[:-gap][together], row[gap:][together]
                for spot, sign in zip(spots, signs):
                    sums += np.bincount(left * DIMS + spot[right], sign[right], ROWS * DIMS)
                    sums += np.bincount(right * DIMS + spot[left], sign[left], ROWS * DIMS)
        used = np.flatnonzero(seen)
        vectors = sums.reshape(ROWS, DIMS)[used].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *map(pa.array, vectors.T)], names=["row", "seen", *names])

    names = [f"v{k}" for k in range(DIMS)]
    partial = texts.select("text").mapInArrow(contexts, ", ".join(f"{c} long" for c in ["row", "seen", *names]))
    table = partial.groupBy("row").agg(F.sum("seen").alias("seen"), *[F.sum(c).alias(c) for c in names]).toArrow()
    out = np.zeros((ROWS, DIMS), dtype=np.float32)
    if table.num_rows:
        vectors = np.stack([table[c].to_numpy() for c in names], axis=1).astype(np.float64)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        share = table["seen"].to_numpy() / table["seen"].to_numpy().sum()
        out[table["row"].to_numpy()] = vectors * (1e-3 / (1e-3 + share))[:, None] ** 0.5
    return out


def pooled(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features) of each whole text; zeros for a text without words."""
    table = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_POOL_BYTES):
            words, row = _parts(batch.column("text"))
            counts = words.counts
            full = counts > 0
            out = np.zeros((batch.num_rows, _FEATURES), dtype=np.float32)
            if full.any():
                at, n = words.first[:-1][full], counts[full][:, None]
                found = table.value[row]
                mean = np.add.reduceat(found, at) / n
                out[full, :DIMS] = mean
                out[full, DIMS:-2] = np.sqrt(np.maximum(np.add.reduceat(found * found, at) / n - mean * mean, 0))
                step = np.zeros(len(found))
                np.einsum("ij,ij->i", apart := found[1:] - found[:-1], apart, out=step[1:])
                step[at] = 0
                out[full, -2] = np.sqrt(np.add.reduceat(step, at) / n[:, 0])
                out[:, -1] = np.log1p(counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), binary_lists(out.ravel(), np.full(len(out), _FEATURES))], names=["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(pool, "doc_id long, features array<float>")


@dataclass
class Network:
    """Two layers over standardised features; `temperature` divides the output before the logistic function."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 5) -> Network:
    """Fit a network to labels 0 and 1 and calibrate it on every seventh row, which the fit leaves out.

    Without rows it answers 0.5; with a single class, about that class's share.
    """
    x = x.astype(np.float64)
    rng = np.random.default_rng(seed)
    dims = x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    weights = [rng.normal(0, (2 / dims) ** 0.5, (dims, hidden)), np.zeros(hidden), np.zeros(hidden), np.array([np.log(share / (1 - share))])]
    net = Network(x.mean(0) if len(x) else np.zeros(dims), x.std(0) + 1e-6 if len(x) else np.ones(dims), weights)
    if len(np.unique(y)) < 2:
        return net
    weights[2] = rng.normal(0, 0.1, hidden)
    aside = np.arange(len(x)) % 7 == 6
    z, t = (x[~aside] - net.centre) / net.scale, y[~aside]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, best = 0, (np.inf, weights)
    for epoch in range(epochs):
        rate = 3e-3 * (1 - epoch / epochs)
        order = rng.permutation(len(z))
        for lo in range(0, len(z), 128):
            a, b = z[order[lo : lo + 128]], t[order[lo : lo + 128]]
            h = np.maximum(a @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3][0], -30, 30))) - b) / len(b)
            back = np.outer(error, weights[2]) * (h > 0)
            step += 1
            for k, g in enumerate((a.T @ back, back.sum(0), h.T @ error, np.array([error.sum()]))):
                g = g + 1e-5 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] = weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        net.weights = weights = list(weights)
        if aside.any() and (loss := _log_loss(net.logits(x[aside]), y[aside])) < best[0]:
            best = (loss, [w.copy() for w in weights])
    if aside.any():
        net.weights = best[1]
        held = net.logits(x[aside])
        net.temperature = float(min(np.geomspace(0.3, 5, 60), key=lambda c: _log_loss(held / c, y[aside])))
    return net


def _log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(y > 0, -logits, logits))))


def score_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every document (doc_id, text) by labels (doc_id, quality): returns doc_id and score.

    The score is the probability of label 1, between 0 and 1. Only the text is looked at. Null and
    empty texts get the score of a text without words; rows with a null label or doc_id teach nothing.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    features = scratch.save(pooled(documents, word_vectors(documents)), "features")
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").join(features, "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "quality").limit(fit_rows).select("quality", "features").toArrow()
    x = sample["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False) if sample.num_rows else np.zeros(0)
    net = fit(x.reshape(-1, _FEATURES), sample["quality"].to_numpy().astype(float))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, _FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(net.probability(x.astype(np.float64)))], names=["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Documents kept for measuring accuracy: a quarter, by the crc32 of the id's text."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by the labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
