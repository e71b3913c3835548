import os

import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st

from mulewatch.llm import piece_encoding
from mulewatch.llm.piece_encoding import PieceEncoder, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both():
    with open(MODEL, "rb") as f:
        model = f.read()
    return PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=600, deadline=None)
@given(text=st.one_of(st.text(), st.text(alphabet="aehinorst .,\n▁"), st.text(alphabet=" \n\tab")))
def test_ids_equal_the_library(both, text):
    encoder, library = both
    assert encoder.encode(text) == library.encode(text)


def test_real_texts_equal_the_library(both, spark, sf0001):
    encoder, library = both
    for (text,) in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect():
        assert encoder.encode(text) == library.encode(text)


def test_frame_keeps_columns_and_handles_null_and_long_texts(both, spark):
    texts = [None, "", "a b", "word " * 60_000, "x" * 3000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = encode_pieces(docs, MODEL).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [both[1].encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [both[1].decode(r.ids) if r.ids else "" for r in rows]
    assert encode_pieces(docs.limit(0), MODEL).columns == ["doc_id", "ids", "decoded"]


def test_many_different_runs_keep_the_frequent_ones_in_bounded_memory(both, monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED_RUNS", 100)
    with open(MODEL, "rb") as f:
        encoder = PieceEncoder(f.read())
    for i in range(500):
        text = f"often n{i}"
        assert encoder.encode(text) == both[1].encode(text)
        kept = {**encoder.seen.before, **encoder.seen}
        assert len(kept) <= 100 and "▁often" in kept
