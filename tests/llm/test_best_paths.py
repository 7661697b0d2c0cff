"""The max-plus scan against the sentencepiece library, with a small unigram model written by hand."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.best_paths import encode_giant_texts

LETTERS = "abcde▁水火"


def field(number, value):
    """One field of a model file: a text or message, a float or a small whole number."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    return bytes([number << 3 | 2, len(value)]) + value


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    rng = random.Random(5)
    pieces = sorted({"".join(rng.choices(LETTERS, k=rng.randint(2, 6))) for _ in range(400)} | set(LETTERS))
    entries = [field(1, b"<unk>") + field(2, 0.0) + field(3, 2)] + [field(1, p.encode()) + field(2, -rng.randint(2000, 9000) * len(p) ** 0.5 // 1 / 1024) for p in pieces]
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(b"".join(field(1, e) for e in entries) + field(2, field(3, 1)) + field(3, field(1, b"identity") + field(4, 0)))
    return str(path)


def test_equals_library(spark, model):
    """Made-up texts of random letters, cut every few characters."""
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcde 水火Z", k=n)) for n in [1, 2, 5, 6, 7, 8, 13, 14, 15, 60, 200, 3000]] + [None, "", " ", "ZZZZZZZZZZZZZZZ", "abcde" * 9]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "abc", 1), (3, texts[3], 1)]
    library = SentencePieceProcessor(model_file=model)
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int")

    def worth(ids):
        return sum(library.get_score(i) for i in ids)

    found = encode_giant_texts(frame, model, chunk=7).collect()
    assert len(found) == len(rows)
    same = 0
    for r in found:
        expected = library.encode("abc" if r.doc_id is None else texts[r.doc_id] or "")
        assert worth(r.ids) == pytest.approx(worth(expected)) and library.decode(r.ids) == library.decode(expected)
        same += r.ids == expected
    assert same >= len(rows) - 2  # equally good ways to cut a text may differ


def test_no_texts(spark, model):
    assert encode_giant_texts(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
