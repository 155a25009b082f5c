"""SentencePiece encoding against the sentencepiece library."""

import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from salesmart.llm.queries import model_file
from salesmart.llm.sentence_pieces import PieceModel, differing_documents, piece_report


@pytest.fixture(scope="module")
def source():
    return model_file("piece_bpe_32k.model")


def odd_texts():
    """Made-up strings of characters that tokenizers treat in special ways."""
    draw = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "▁", "the", "The", "ing", "a", "e", "é", "é", "世界", "𝄞", "👩‍👧", "\x00", "�", "<s>", "<0x0A>", "123", ".", "ÿ", "\xa0", "don't"]
    return [None, "", " ", "a" * 5000, " " * 700, *("".join(draw.choice(parts, draw.integers(1, 40))) for _ in range(3000))]


def test_equals_the_library(source):
    own, library = PieceModel(source), SentencePieceProcessor(model_proto=source)
    for text in odd_texts():
        ids = library.encode(text or "")
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)
    for ids in np.random.default_rng(6).integers(0, 1000, (2000, 12)).tolist():
        assert own.decode(ids) == library.decode(ids)


def test_report_and_check_against_the_library(spark, source):
    library = SentencePieceProcessor(model_proto=source)
    texts = dict(enumerate(odd_texts()))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    for row in piece_report(docs, source).collect():
        ids = library.encode(texts[row.doc_id] or "")
        written = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row[1:] == (len(ids), written, hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert differing_documents(docs, source).count() == 0
    assert differing_documents(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")), source).count() == 0
    assert piece_report(docs.where("false"), source).count() == 0
