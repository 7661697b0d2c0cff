"""Token files: the ids of a corpus in fixed-width bit packing, with random access by document.

A token file is a Parquet folder that Spark writes and commits, so lost executors leave no half file
behind. Its rows are blocks of whole documents in ascending doc_id order:

- shard: the task that wrote the block; blocks of a shard follow one another
- start: ids in the shard before this block
- doc_ids, ends: the block's documents, and for each the number of the block's ids up to its end
- width: bits per id, the fewest that hold the vocabulary
- packed: the ids, each in `width` bits, most significant bit first
"""

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import binary_lists, slices
from ledgerline.llm.pieces import WordIds
from ledgerline.llm.words import Words, split_words
from ledgerline.plans.storage import Scratch

#: A block is closed once it has this many ids; a longer document makes a longer block.
BLOCK_IDS = 1 << 18
BLOCKS = "shard int, start long, doc_ids array<long>, ends array<int>, width int, packed binary"
SPANS = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)  # printable ASCII other than letters, and but for the apostrophe of 's and 'll
_MARK[33:65] = _MARK[91:97] = _MARK[123:127] = True
_MARK[39] = False


def id_width(vocabulary: int) -> int:
    """The fewest bits that hold every id below `vocabulary`."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Put each id in `width` bits."""
    if width in (8, 16, 32):
        return ids.astype(f">u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width - 1, -1, -1, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def unpack_ids(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """Ids number first to last - 1 of a block, reading only the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, dtype=f">u{width // 8}", count=last - first, offset=first * width // 8).astype(np.uint32)
    a, b = first * width, last * width
    bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8, count=(b + 7) // 8 - a // 8, offset=a // 8))
    bits = bits[a % 8 : a % 8 + b - a].reshape(-1, width).astype(np.uint32)
    return bits @ (np.uint32(1) << np.arange(width - 1, -1, -1, dtype=np.uint32))


class CorpusTokenizer:
    """Encodes batches of texts with the tokenizers library, as `encode(text, add_special_tokens=False)` does.

    For tokenizers that lower-case and whose pre-tokenizer splits at white space and between letters
    and other ASCII characters, apostrophes aside. Texts that hold the string of an added token are
    encoded as a whole, since such a string may reach across those cuts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many workers as there are cores
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)).encode(), re.IGNORECASE) if added else None
        self.words = WordIds(lambda words: [e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text; a null has none."""
        found = split_words(texts, lower=True)
        if self.added and self.added.search(found.data.tobytes()):
            parts = [self._whole(t) for t in texts.to_pylist()]
            return np.concatenate(parts), np.array([len(p) for p in parts])
        cut = np.flatnonzero((_LETTER[found.data[:-1]] & _MARK[found.data[1:]]) | (_MARK[found.data[:-1]] & _LETTER[found.data[1:]])) + 1
        cut = cut[~np.isin(cut, found.begin[found.first[1:-1][found.first[1:-1] < len(found.begin)]])]
        begin = np.sort(np.concatenate([found.begin, cut]))
        end = np.sort(np.concatenate([found.end, cut]))
        edges = np.append(found.begin, len(found.data))[found.first]
        first = np.searchsorted(begin, edges)
        ids, counts = self.words(Words(found.data, begin, end, first))
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[first])

    def _whole(self, text: str | None) -> np.ndarray:
        return np.array(self.library.encode(text or "", add_special_tokens=False).ids, dtype=np.int32)


_LOADED: dict[str, CorpusTokenizer] = {}


def tokenizer(path: str) -> CorpusTokenizer:
    """The worker's tokenizer for a file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = CorpusTokenizer(path)
    return _LOADED[path]


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text of documents (doc_id, text), append `end_id`, and write a token file.

    Null and empty texts have only the end id. Documents with equal doc_id stay side by side; rows
    without one are left out.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path)
        width = id_width(encode.library.get_vocab_size())
        shard, start = TaskContext.get().partitionId(), 0
        docs, counts, ids, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            n = np.concatenate(counts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()), pa.array([start], pa.int64()),
                    binary_lists(np.concatenate(docs), np.array([len(n)])), binary_lists(np.cumsum(n).astype(np.int32), np.array([len(n)])),
                    pa.array([width], pa.int32()), pa.array([pack_ids(np.concatenate(ids), width)], pa.binary()),
                ],
                names=["shard", "start", "doc_ids", "ends", "width", "packed"],
            )

        for batch in slices(batches):
            found, n = encode(batch.column("text"))
            docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            counts.append(n + 1)
            ids.append(np.insert(found, np.cumsum(n), end_id))
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield block()
                start, docs, counts, ids, held = start + held, [], [], [], 0
        if held:
            yield block()

    ordered = documents.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_spans(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file back: per document where its ids begin, how many they are, and their crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ends = np.array(row["ends"], dtype=np.int64)
            begins = np.concatenate([[0], ends[:-1]])
            data = memoryview(unpack_ids(row["packed"], row["width"], 0, int(ends[-1])).astype("<u4").tobytes())
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), row["shard"], dtype=np.int32)), pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begins), pa.array(ends - begins), pa.array(crc, pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
            )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: the ids in all shards with smaller documents.
    ahead = Window.orderBy("_least").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.min(F.get("doc_ids", F.lit(0))).alias("_least"), F.sum(F.element_at("ends", -1).cast("long")).alias("_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(ahead), F.lit(0)).alias("_ahead"))
    found = blocks.mapInArrow(spans, SPANS).join(F.broadcast(shards), "shard")
    return found.select("doc_id", (F.col("start") + F.col("_ahead")).alias("start"), "n_tokens", "ids_crc32")


def corpus_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents to a token file and report what it holds for each of them."""
    path = Scratch(spark, "token_files").path("corpus")
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_path, end_id)
    return read_spans(spark, path)
