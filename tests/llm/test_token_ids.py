"""Token files and SentencePiece ids against the tokenizer libraries, text by text."""

import os
import zlib

import numpy as np
import pytest

from ledgerline.llm.sentence_pieces import decode_ids, encode_texts, model_file
from ledgerline.llm.token_files import pack_ids, read_spans, unpack_ids, write_tokens
from ledgerline.plans.storage import Scratch
from llm.texts import SCHEMA, documents

# Made up for the test: marks of added tokens, apostrophes, combining marks and spaces of several kinds.
ODD = ["it's I'LL a'b-c", "a<|endoftext|>b <|STARTOFTEXT|>", "é≮  x y", "a  b \n\n c\t▁d", "'", "1234 a1b2"]


def rows():
    return documents(30) + [(1000 + i, t, "en", "s", len(t)) for i, t in enumerate(ODD)]


def test_token_file_holds_the_librarys_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start, expected = Tokenizer.from_file(path), 0, set()
    for doc_id, text, *_ in sorted(rows()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    folder = Scratch(spark, "test").path("tokens")
    write_tokens(spark.createDataFrame(rows(), SCHEMA).repartition(4), folder, path, end_id=2)
    assert {tuple(r) for r in read_spans(spark, folder).collect()} == expected


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17])
def test_packed_ids_come_back_in_any_range(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 999)
    packed = pack_ids(ids, width)
    assert len(packed) == -(-999 * width // 8)
    assert unpack_ids(packed, width, 0, 999).tolist() == ids.tolist()
    assert unpack_ids(packed, width, 333, 334).tolist() == [ids[333]]


def test_sentence_pieces_round_trip(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file())
    encoded = encode_texts(spark.createDataFrame(rows(), SCHEMA), model_file())
    for r in decode_ids(encoded, model_file()).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
