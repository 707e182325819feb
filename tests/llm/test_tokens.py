"""The chunk table of SentencePiece encoding: its size, long chunks and broken bytes."""

import os
import random

import pytest
import sentencepiece

from terrabrick.llm.tokens import TABLE_BYTES, ChunkCodec, encode_documents, token_digests

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def model():
    return open(MODEL, "rb").read()


def test_texts_without_spaces_leave_the_table_small(model):
    r, codec = random.Random(1), ChunkCodec(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for _ in range(20):
        texts = ["".join(chr(r.randrange(0x4E00, 0x5E00)) for _ in range(3000)) + " and words" for _ in range(20)]
        for text, (n, ids, back) in zip(texts, codec.digests(texts)):
            want = [*library.encode(text), library.eos_id()]
            assert (n, ids, back) == (len(want), " ".join(map(str, want)), library.decode(want))
    assert codec.size < 10_000 and max(map(len, codec.ids)) < 20


def test_a_full_table_is_emptied(model, monkeypatch):
    assert TABLE_BYTES < 1 << 30
    monkeypatch.setattr("terrabrick.llm.tokens.TABLE_BYTES", 50_000)
    codec = ChunkCodec(model)
    for i in range(30):
        codec.digests([" ".join(f"word{i}x{k}" for k in range(60))])
        assert len(codec.ids) < 250


def test_invalid_bytes_and_no_documents(spark, model):
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'41ff42' AS string) AS text")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = [*library.encode("A\ufffdB"), library.eos_id()]
    assert encode_documents(docs, model, ["doc_id"]).first().ids == want
    assert token_digests(docs, model, ["doc_id"]).first().n_tokens == len(want)
    assert token_digests(docs.limit(0), model, ["doc_id"]).count() == 0
