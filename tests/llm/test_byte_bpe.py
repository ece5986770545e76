"""Ids and bytes against the vocabulary's own library."""

import base64
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from ledgerline.llm import byte_bpe
from ledgerline.llm.jobs import BYTE_RANKS, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts: blanks of all kinds, special tokens, letters of new Unicode versions, characters outside all tokens.
ODD = ["", " ", "  a  b ", "\n\n x\r\n", "it's 'sam ''s DON'T", "<|endoftext|> hi", "<unk>", "\x00\x1c\x85\u2028a", "x" * 5000, "ab " * 3000, "١٢٣ 12 ½ Ⅷ", "😀\u200d\U00020000", "a\u088fb \ua7cec", "1\U00011de0 2", "▁a ĀāĂ ǿ", "é" * 90]


@pytest.fixture(scope="module")
def texts(data_root):
    return ODD + pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_file(BYTE_RANKS), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, documents, texts, library):
    docs = documents([*enumerate(texts), (-1, None), (0, texts[0])]).withColumnRenamed("source", "ids").withColumnRenamed("lang", "decoded")
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_documents(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "decoded", "n_chars", "ids", "n_tokens"]
    rows = byte_bpe.decode_documents(encoded, ranks).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        want = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert bytes(r.decoded) == (r.text or "").encode()
    assert sorted(byte_bpe.encode_and_decode(docs, ranks).select("doc_id", "ids", "decoded").collect()) == sorted((r.doc_id, r.ids, r.decoded) for r in rows)
    assert byte_bpe.encode_and_decode(docs.limit(0), ranks).count() == 0


def test_every_token_and_forgotten_pre_tokens(texts, library, monkeypatch):
    for name, value in (("REMEMBERED", 20), ("LONG_PRE_TOKEN", 6), ("LONG_TEXT", 900), ("AT_ONCE", 50)):
        monkeypatch.setattr(byte_bpe, name, value)
    codec = byte_bpe.ByteCodec(byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS)))
    assert codec.tokens.to_pylist() == [library.decode_single_token_bytes(i) for i in range(library.n_vocab)]
    for i in range(0, library.n_vocab, 7):
        token = library.decode_single_token_bytes(i)
        assert codec.pieces.encode(byte_bpe.as_characters(token)) == [i]
    for part in (texts[:40], texts[40:80]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(part)] == library.encode_ordinary_batch(part)
    assert len(codec.known) <= 20


def test_ranks_with_a_gap():
    with pytest.raises(ValueError, match="ranks"):
        byte_bpe.piece_model(b"YQ== 0\nYg== 2\n")
