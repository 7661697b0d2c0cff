"""Operators on tables without rows give tables without rows."""

import os

from ledgerline.llm.chat import rotate_perspectives
from ledgerline.llm.mixing import cyclic_weights, mix_sources
from ledgerline.llm.quality import score_quality
from ledgerline.llm.secret_scan import mask_secrets, scan_secrets
from ledgerline.llm.sentence_pieces import encode_texts, model_file
from ledgerline.llm.token_files import read_spans, write_tokens
from llm.texts import SCHEMA


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert score_quality(none, spark.createDataFrame([], "doc_id long, quality int")).collect() == []
    assert scan_secrets(none).collect() == mask_secrets(none).collect() == []
    assert encode_texts(none, model_file()).collect() == []
    sizes = none.selectExpr("doc_id", "source", "n_chars AS size")
    assert mix_sources(sizes, cyclic_weights(sizes)).collect() == []
    write_tokens(none, str(tmp_path / "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert read_spans(spark, str(tmp_path / "tokens")).collect() == []


def test_no_conversations(spark):
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
