"""SentencePiece encoding and decoding of whole texts with a given model.

No piece of a usual model reaches from a character that isn't a space to a following space, so a text
falls apart at the beginning of every run of spaces. Its ids are those of its parts one after another, and each
distinct part is encoded only once. A text is held whole by one task; `best_paths` splits giant texts for unigram models.
"""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from ledgerline.llm.batches import binary_lists, slices
from ledgerline.llm.pieces import WordIds
from ledgerline.llm.words import Words, text_bytes

_SPACE = "▁"


class PieceTokenizer:
    """Encodes and decodes as the sentencepiece library does, for many texts at once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Texts can be cut if spaces occur only at the front of pieces and the model leaves spaces and line feeds alone.
        crossing = any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces)
        lead = self.library.encode("\n")
        self.separable = not crossing and self.library.decode(self.library.encode("a  b \n")) == "a  b \n" and len(lead) == 2
        # A line feed in front keeps the library from adding its own space to a part.
        self.parts = WordIds(lambda parts: [ids[len(lead) :] for ids in self.library.encode(["\n" + p for p in parts], num_threads=1)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each; a null or empty text has none."""
        if not self.separable or (len(texts) and pc.any(pc.match_substring(texts, _SPACE)).as_py()):  # the mark stands for a space
            ids = self.library.encode([t or "" for t in texts.to_pylist()], num_threads=1)
            return np.array([i for x in ids for i in x], dtype=np.int32), np.array([len(x) for x in ids], dtype=np.int64)
        data, at = text_bytes(texts)
        full = np.diff(at) > 0
        data = np.insert(data, at[:-1][full], 32)  # the space that the library puts before a text
        at = at + np.concatenate([[0], np.cumsum(full)])
        space, feed = data == 32, data == 10
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[1:] |= feed[:-1] & ~feed[1:]
        begins[at[:-1][full]] = True
        begin = np.flatnonzero(begins)
        words = Words(data, begin, np.append(begin[1:], len(data)), np.searchsorted(begin, at))
        ids, counts = self.parts(words)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[words.first])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        return self.library.decode([x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]) if len(counts) else []


_LOADED: dict[str, PieceTokenizer] = {}


def piece_tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer for a model file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = PieceTokenizer(path)
    return _LOADED[path]


def _with_field(frame: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*frame.schema.fields, StructField(name, kind)])


def encode_texts(documents: DataFrame, model_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the ids of every whole text as an array; null and empty texts have an empty one.

    An input column called like `into` is replaced.
    """
    documents = documents.drop(into)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids, counts = piece_tokenizer(model_path).encode(batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, binary_lists(ids, counts)], names=[*batch.schema.names, into])

    return documents.mapInArrow(encode, _with_field(documents, into, ArrayType(IntegerType())))


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of every array of ids; a null array gives an empty text."""
    encoded = encoded.drop(into)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                texts = piece_tokenizer(model_path).library.decode([x or [] for x in part.column(ids).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, into])

    return encoded.mapInArrow(decode, _with_field(encoded, into, StringType()))


def model_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of every whole document, and whether decoding them gives back its text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, model_file()), model_file())
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
