"""Spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart agree in their first or in their second half, so only words that share a half
and have the same or the next length are compared. There, NumPy products of letter counts give the
squared distances of all words at once. One inserted or deleted letter makes 1, a replaced one 2, so
pairs further apart are out, and the rest are verified letter by letter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.storage import Scratch

#: Words that are compared at once at most; larger groups are cut into pairs of tiles for several tasks.
TILE = 8_192
#: Words that a task holds, and distances that it computes at once.
TASK_WORDS, CELLS = 1 << 16, 1 << 22
#: A form is at least this many times as frequent as its variants.
RATIO = 10
_PAIRS = "word string, n long, near string, near_n long"


def word_counts(texts: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the longest runs of letters in ``text``, A to Z lower-cased, with their occurrences.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Words with fewer code points or occurrences are left out. Null and
    empty texts have none.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counted = runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(F.translate("run", upper, upper.lower()).alias("word"))
    return counted.agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _one_edit(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows differ by one code point; ``other`` has one column more, which is 0 where it is no longer."""
    n = short.shape[1]
    same, moved = short == other[:, :n], short == other[:, 1:]
    longer = other[:, n] != 0
    return np.where(longer, (np.logical_and.accumulate(same, axis=1) | moved).all(axis=1), (~same).sum(axis=1) == 1)


def _near_pairs(codes: np.ndarray, counts: np.ndarray, tile: np.ndarray, half: int, second: bool) -> Iterator[np.ndarray]:
    """Index pairs of near words in one group; the first of a pair is as short as the group's words get."""
    squares = (counts * counts).sum(axis=1)
    short = np.flatnonzero(codes[:, -1] == 0)
    step = max(1, CELLS // len(codes))
    for at in range(0, len(short), step):
        rows = short[at : at + step]
        distance = squares[rows, None] + squares - 2 * (counts[rows] @ counts.T)
        i, j = np.nonzero(distance < 2.5)
        i = rows[i]
        keep = (i < j) | (codes[j, -1] != 0)  # two short words meet twice
        if tile[0] != tile[-1]:
            keep &= tile[i] != tile[j]  # each tile by itself is compared elsewhere
        i, j = i[keep], j[keep]
        near = _one_edit(codes[i, :-1], codes[j])
        if second:
            near &= (codes[i, :half] != codes[j, :half]).any(axis=1)  # the others share the first half too
        yield np.stack([i[near], j[near]])


def _compare(table: pa.Table) -> pa.Table:
    """Near words of all groups in a bucket, each pair in both directions."""
    table = table.sort_by([(c, "ascending") for c in ("length", "second", "half", "low", "high", "tile")]).combine_chunks()
    length, second, low, high, tile = (table[c].to_numpy() for c in ("length", "second", "low", "high", "tile"))
    half = table["half"].combine_chunks().dictionary_encode()
    half = (half.combine_chunks() if isinstance(half, pa.ChunkedArray) else half).indices.to_numpy()
    keys = np.stack([length, second, half, low, high])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    words = np.array(table["word"].to_pylist(), dtype=object)
    found = []
    for size in np.unique(length):
        a, b = np.searchsorted(length, [size, size + 1])
        codes = words[a:b].astype(f"U{size + 1}").view(np.uint32).reshape(b - a, size + 1)
        letters, which = np.unique(codes, return_inverse=True)
        counts = np.zeros((b - a, len(letters)), dtype=np.float32)
        np.add.at(counts, (np.repeat(np.arange(b - a), size + 1), which.ravel()), 1)
        counts[:, letters == 0] = 0
        own = [*starts[(starts >= a) & (starts < b)] - a, b - a]
        for s, e in zip(own, own[1:]):
            for pair in _near_pairs(codes[s:e], counts[s:e], tile[a + s : a + e], size // 2, bool(second[a + s])):
                found.append(pair + a + s)
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    one, other = table.select(["word", "n"]).take(pa.array(np.append(i, j))), table.select(["word", "n"]).take(pa.array(np.append(j, i)))
    return pa.table({"word": one["word"], "n": one["n"], "near": other["word"], "near_n": other["n"]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two of the distinct words that differ by one code point inserted, deleted or replaced."""
    size = F.length("word")
    halves = [
        F.struct(length.alias("length"), second.alias("second"), half.alias("half"))
        for length in (size, size - 1)
        for second, half in ((F.lit(0), F.substring("word", F.lit(1), F.floor(length / 2).cast("int"))), (F.lit(1), F.right("word", length - F.floor(length / 2).cast("int"))))
    ]
    held = words.select("word", "n", F.explode(F.array(*halves)).alias("g")).select("word", "n", "g.*")
    group = ["length", "second", "half"]
    met = held.groupBy(*group).agg(F.count("*").alias("size"), F.bool_or(F.length("word") == F.col("length")).alias("any_short")).where("size > 1 AND any_short")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    tiled = held.join(met.select(*group, tiles.alias("tiles")), group).withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = paired.select("word", "n", *group, "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    buckets = 1 + words.count() * 4 // TASK_WORDS
    bucket = F.pmod(F.xxhash64(*group, "low", "high"), F.lit(buckets))
    return placed.groupBy(bucket).applyInArrow(_compare, _PAIRS)


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words (word, n).

    A word's form is its most frequent near word, the first in code-point order among equals, if it is at least
    ``ratio`` times as frequent. Its root is where following forms ends; a word without a form is its own.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.save(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= F.col("n") * ratio
    formed = scratch.save(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")
        ),
        "forms",
    )
    # Each step along the forms multiplies n, so there are few; every round doubles how many are taken.
    links, rounds = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        links = scratch.save(links, f"roots-{rounds}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not links.join(onward, "root", "left_semi").limit(1).count():
            break
        links, rounds = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), rounds + 1
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
