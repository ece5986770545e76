"""Counts and ids against the tokenizers' own libraries."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import sentencepiece_codec as sp
from ledgerline.llm import token_counts as tc
from ledgerline.llm.jobs import BYTE_BPE, PIECE_MODEL, tokenizer_file

# Made-up texts with odd blanks, markers, special tokens and rare characters.
ODD = ["", " ", "  ", "a ", " a", "a  b", "\n", " \n\n x", "é▁x", "😀 \U00020000 x", "\x00", "it's 'sam ''s DON'T", "<|endoftext|> hi <|endoftext|>", "࢏ a", "x" * 3000, "١٢٣ 12 ½", "a b\x85c\x1cd"]


@pytest.fixture(scope="module")
def texts(data_root):
    return ODD + pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()


def test_token_counts(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(tc, "LONG_TEXT", 2000)
    library = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    counter = tc.TokenCounter(library.to_str())
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [counter.count(t) for t in texts] == want
    docs = documents([*enumerate(texts), (-1, None)])
    got = {r.doc_id: r.n for r in docs.select("doc_id", tc.token_count(docs, tokenizer_file(BYTE_BPE)).alias("n")).collect()}
    assert got == {**dict(enumerate(want)), -1: 0}
    assert docs.limit(0).select(tc.token_count(docs.limit(0), tokenizer_file(BYTE_BPE))).count() == 0


def test_piece_ids_and_round_trip(spark, documents, texts):
    model = tokenizer_file(PIECE_MODEL)
    own = SentencePieceProcessor(model_file=model)
    docs = documents([*enumerate(texts), (-1, None)]).withColumnRenamed("source", "ids")
    encoded = sp.encode_documents(docs, model)
    assert encoded.columns == ["doc_id", "text", "lang", "n_chars", "ids", "n_ids", "parity"]
    got = {r.doc_id: r for r in sp.decode_documents(encoded, model).collect()}
    assert got[-1].ids is None and got[-1].decoded is None
    for i, text in enumerate(texts):
        assert got[i].ids == own.encode(text) and got[i].n_ids == len(got[i].ids)
        assert got[i].decoded == text.replace("▁", " ") and got[i].parity
    both = {r.doc_id: r.lossless for r in sp.encode_and_decode(docs, model).collect()}
    assert both == {-1: True, **{i: "▁" not in t for i, t in enumerate(texts)}}
    assert sp.encode_and_decode(docs.limit(0), model).count() == 0


def test_long_texts_and_forgotten_words(texts, monkeypatch):
    for name, value in (("LONG_TEXT", 800), ("REMEMBERED", 30), ("LONG_WORD", 5), ("AT_ONCE", 7)):
        monkeypatch.setattr(sp, name, value)
    with open(tokenizer_file(PIECE_MODEL), "rb") as f:
        codec = sp.Codec(f.read())
    some = [*texts[:60], " ".join(texts[20:40]) + "  end  "]
    for part in (some[:30], some[30:]):
        ids, same = codec.encode_batch(pa.array(part))
        assert ids.to_pylist() == codec.own.encode(part) and all(same.to_pylist())
    assert len(codec.known) <= 31


def test_unigram_model_with_normaliser_and_bytes_that_are_no_text():
    proto = sp.sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = sp.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece, score, kind in [("<unk>", 0, 2), *[(f"<0x{b:02X}>", 0, 6) for b in range(256)], ("▁", -3, 1), ("a", -2, 1), ("b", -2.5, 1), ("ab", -2.2, 1), ("▁a", -1.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = proto.SerializeToString()
    texts = ["ab", " a  b ab ", "é a", "", "bab aab"]
    codec = sp.Codec(model)
    ids, same = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == codec.own.encode(texts) and all(same.to_pylist())
    assert sp.Codec(model).decode_batch(pa.array([[1 + 0xFF, 258]], pa.list_(pa.int32()))).to_pylist() == ["�a"]
