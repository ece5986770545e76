"""SentencePiece models run by the tokenizers library.

The model file's protobuf gives the normaliser, the marker that stands for
blanks, the pieces with their scores, and the byte pieces for everything else.
They are rebuilt as a ``tokenizers`` tokenizer, which encodes words in parallel
threads. Words can be encoded alone because no piece of the model has a marker
after another character. Models where one does are encoded text by text.

Parity is verified everywhere: whatever a worker encodes for the first time is
also encoded by the model's own library, and ``parity`` is false for every text
with a difference. A worker remembers short words up to a fixed number.

Defined cases: null texts give null ids and decode to null; empty texts give no
ids. Invalid UTF-8 in decoded ids becomes U+FFFD. Texts that hold the marker
character itself decode to a blank there, as with the model. An empty table
gives an empty result. Other columns pass through; the added columns (``ids``,
``n_ids`` and ``parity``, also ``lossless`` or ``decoded``) replace columns of
those names.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from ledgerline.llm.words import map_column

MARKER = "▁"
REMEMBERED = 100_000
LONG_WORD = 64
THREADS = 2
SLICE_BYTES = 2 << 20
SLICE_IDS = 500_000
AT_ONCE = 4096
LONG_TEXT = 1 << 20
# Blanks and the word that follows them.
UNIT = re.compile(" +[^ ]*")
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, BYTE = 2, 3, 6


class Codec:
    """Encodes and decodes with a SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        self.proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, normalizer = self.proto.trainer_spec, self.proto.normalizer_spec
        if trainer.model_type not in (UNIGRAM, BPE) or trainer.treat_whitespace_as_suffix or not normalizer.escape_whitespaces:
            raise ValueError("only unigram and BPE models with a leading blank marker are supported")
        self.pieces = [p.piece for p in self.proto.pieces]
        self.prefix = normalizer.add_dummy_prefix
        steps = [normalizers.Precompiled(normalizer.precompiled_charsmap)] if normalizer.precompiled_charsmap else []
        if normalizer.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.plain = not steps
        steps += [normalizers.Prepend(MARKER)] if self.prefix else []
        self.tokenizer = Tokenizer(self._model(trainer))
        self.tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        self.by_word = not any(regex.search(f"[^{MARKER}]{MARKER}", p) for p in self.pieces)
        if self.by_word:
            self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+"), "isolated")
        self.by_word = self.by_word and self.plain and self.prefix
        self.own = SentencePieceProcessor(model_proto=model)
        # The ids of known words as 32-bit numbers, and words that the model's own library encodes otherwise.
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        surface = [self._bytes(p) for p in self.proto.pieces]
        # The second half serves for a text's first piece, which loses the blank put before every text.
        self.surface = pa.array(surface + [b.removeprefix(b" ") if self.prefix else b for b in surface], pa.binary())

    def _model(self, trainer):
        if trainer.model_type == UNIGRAM:
            return models.Unigram([(p.piece, p.score) for p in self.proto.pieces], trainer.unk_id, trainer.byte_fallback)
        score = {p.piece: p.score for p in self.proto.pieces if p.type not in (UNKNOWN, CONTROL, BYTE)}
        rank = {p: i for i, p in enumerate(self.pieces)}
        merges = [(p[:k], p[k:]) for p in score for k in range(1, len(p)) if p[:k] in score and p[k:] in score]
        merges.sort(key=lambda m: (-score[m[0] + m[1]], rank[m[0] + m[1]], rank[m[0]], rank[m[1]]))
        return models.BPE(rank, merges, unk_token=self.pieces[trainer.unk_id], fuse_unk=True, byte_fallback=trainer.byte_fallback)

    def _bytes(self, piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        if piece.type == CONTROL:
            return b""
        return self.proto.trainer_spec.unk_surface.encode() if piece.type == UNKNOWN else piece.piece.replace(MARKER, " ").encode()

    def _encode(self, texts: list[str]) -> Iterator[tuple[str, bytes, bool]]:
        """Each text with its ids and whether the model's own library agrees, a bounded number at a time."""
        for start in range(0, len(texts), AT_ONCE):
            part = texts[start : start + AT_ONCE]
            for text, found, own in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), self.own.encode(part, num_threads=1), strict=True):
                yield text, array("i", found.ids).tobytes(), found.ids == own

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {}
            self.differing.clear()
        for word, ids, same in self._encode([w for w in words if w not in self.known]):
            self.known[word] = ids
            if not same:
                self.differing.add(word)
        # An empty word is the blank at a text's end; alone, it would be an empty text.
        self.known[""] = np.int32(self.pieces.index(MARKER)).tobytes()

    def _words(self, text: str) -> Iterator[list[str]]:
        """The text's words without the blank before each, a bounded number at a time."""
        text = text.replace(MARKER, " ")
        if len(text) < LONG_TEXT and "  " not in text and text[0] != " ":
            yield text.split(" ")
            return
        found = UNIT.finditer(" " + text)
        while words := [m.group()[1:] for m in islice(found, LONG_TEXT // 8)]:
            yield words

    def _by_word(self, text: str) -> tuple[bytes, bool]:
        ids, same = [], True
        for words in self._words(text):
            if not all(map(self.known.__contains__, words)):
                self._learn(set(words))
            ids.append(b"".join(map(self.known.__getitem__, words)))
            same = same and (not self.differing or self.differing.isdisjoint(words))
        return b"".join(ids), same

    def encode_batch(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """A list of ids for every text of an Arrow string array, and whether the model's own library gives the same."""
        values = texts.to_pylist()
        some = [t for t in values if t]
        if self.by_word:
            # Learned for many texts together, so that the library's threads have work.
            self._learn(set(chain.from_iterable(chain.from_iterable(self._words(t)) for t in some if len(t) < LONG_TEXT)))
            found = map(self._by_word, some)
        else:
            found = ((ids, same) for _, ids, same in self._encode(some))
        encoded = [next(found) if t else (b"", True) for t in values]
        if len(self.known) > REMEMBERED or any(len(w) > LONG_WORD for w in self.known):
            self.known = {w: ids for w, ids in islice(self.known.items(), REMEMBERED) if len(w) <= LONG_WORD}
        bounds = np.cumsum([0, *[len(ids) // 4 for ids, _ in encoded]]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(ids for ids, _ in encoded), np.int32))
        missing = pc.is_null(texts)
        return pa.ListArray.from_arrays(pa.array(bounds), flat, mask=missing), pa.array([same for _, same in encoded])

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids."""
        length = np.asarray(pc.fill_null(pc.list_value_length(ids), 0), np.int64)
        bounds = np.r_[0, np.cumsum(length)]
        flat = np.array(ids.flatten(), np.int64)
        flat[bounds[:-1][length > 0]] += len(self.pieces)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), self.surface.take(pa.array(flat))), b"")
        try:
            text = joined.cast(pa.string())
        except pa.ArrowInvalid:
            text = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
        return pc.if_else(pc.is_valid(ids), text, pa.scalar(None, pa.string()))


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> Codec:
    """The worker's codec for this model; later tasks go on with the words it knows."""
    return Codec(model)


def _map_column(df: DataFrame, source: str, model_file: str, most: int, added: dict[str, T.DataType], compute) -> DataFrame:
    with open(model_file, "rb") as f:
        model = f.read()

    def start():
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        return partial(compute, shared_codec(model))

    return map_column(df, source, most, added, start)


ENCODED = {"ids": T.ArrayType(T.IntegerType()), "n_ids": T.IntegerType(), "parity": T.BooleanType()}


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (the whole text's piece ids), ``n_ids`` and ``parity``."""

    def encode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids, same = codec.encode_batch(texts)
        return [ids, pc.list_value_length(ids), same]

    return _map_column(docs, text, model_file, SLICE_BYTES, ENCODED, encode)


def decode_documents(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text that its ids stand for, as ``decoded``."""
    return _map_column(encoded, ids, model_file, SLICE_IDS, {"decoded": T.StringType()}, lambda codec, found: [codec.decode_batch(found)])


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``encode_documents`` plus ``lossless``: whether the ids decode to exactly the text. Both directions take one step."""

    def both(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids, same = codec.encode_batch(texts)
        equal = pc.or_(pc.fill_null(pc.equal(codec.decode_batch(ids), texts), False), pc.is_null(texts))
        return [ids, pc.list_value_length(ids), same, equal]

    return _map_column(docs, text, model_file, SLICE_BYTES, {**ENCODED, "lossless": T.BooleanType()}, both)
