"""Byte-level BPE vocabularies run as SentencePiece models.

A rank file lists tokens (any byte strings) in the order in which they were
merged. It is serialised as a SentencePiece BPE model: each byte is mapped to one
character, each token is a piece of such characters, and its score is the
negative rank, so that the library merges in the file's order. The normaliser
changes nothing.

A text is first split by the vocabulary's pattern; each pre-token is encoded
alone. A worker remembers short pre-tokens up to a fixed number. Decoding maps
the pieces' characters back to bytes.

Ids are stored packed, four bytes each, lowest byte first.

Defined cases: null and empty texts have no ids, and no ids decode to no bytes.
Null ids decode to no bytes too. Special tokens written in a text are ordinary text.
Repeated rows give repeated results and an empty table an empty one. Other columns
pass through; ``ids``, ``n_tokens`` and ``decoded`` replace columns of those names.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerline.llm.words import map_column

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{other}]+|\s+(?!\S)|\s+"
# Letters and digits of newer Unicode versions, which the vocabularies' own library takes for symbols.
NEWER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    r"\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
SPLIT = regex.compile(PATTERN.format(letter=r"\p{L}", digit=r"\p{N}", other=r"\p{L}\p{N}"))
SPLIT_ASCII = re.compile(PATTERN.format(letter="[A-Za-z]", digit="[0-9]", other="A-Za-z0-9"), re.ASCII)
HAS_NEWER = re.compile(f"[{NEWER}]")
SPLIT_NEWER = regex.compile(PATTERN.format(letter=rf"[\p{{L}}--[{NEWER}]]", digit=rf"[\p{{N}}--[{NEWER}]]", other=rf"[[\p{{L}}\p{{N}}]--[{NEWER}]]"), regex.V1)

TO_CHARACTERS = {byte: 0x100 + byte for byte in range(256)}
TO_BYTES = {character: byte for byte, character in TO_CHARACTERS.items()}
REMEMBERED = 500_000
LONG_PRE_TOKEN = 64
LONG_TEXT = 1 << 20
AT_ONCE = 100_000
SLICE_BYTES = 2 << 20
SLICE_PACKED = 2 << 20
NORMAL, UNKNOWN, BPE = 1, 2, 2


def as_characters(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").translate(TO_CHARACTERS)


def pre_token_pattern(text: str) -> re.Pattern | regex.Pattern:
    """The vocabulary's split pattern, in the fastest form that is right for this text."""
    if text.isascii():
        return SPLIT_ASCII
    return SPLIT_NEWER if HAS_NEWER.search(text) else SPLIT


def piece_model(rank_file: bytes) -> bytes:
    """The SentencePiece model of a rank file, whose lines hold a token in base64 and its rank."""
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, rank_file.splitlines()))
    if [rank for rank, _ in ranks] != list(range(len(ranks))):
        raise ValueError("the ranks of a vocabulary have to be 0, 1, 2, and so on")
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = BPE
    keep = model.normalizer_spec
    keep.name, keep.add_dummy_prefix, keep.remove_extra_whitespaces, keep.escape_whitespaces = "identity", False, False, False
    for rank, token in ranks:
        model.pieces.add(piece=as_characters(token), score=-rank, type=NORMAL)
    model.pieces.add(piece="<unk>", type=UNKNOWN)
    return model.SerializeToString()


class ByteCodec:
    """Encodes text and decodes ids with a model made by ``piece_model``."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        # Pre-token to packed ids.
        self.known: dict[str, bytes] = {}
        self.tokens = pa.array([self.pieces.id_to_piece(i).translate(TO_BYTES).encode("latin-1") for i in range(self.pieces.get_piece_size() - 1)], pa.binary())

    def _learn(self, pre_tokens: set[str]) -> None:
        new = [p for p in pre_tokens if p not in self.known]
        encoded = self.pieces.encode([as_characters(p.encode()) for p in new], num_threads=1)
        self.known.update((p, array("I", ids).tobytes()) for p, ids in zip(new, encoded, strict=True))

    def _forget(self) -> None:
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(((p, ids) for p, ids in self.known.items() if len(p) <= LONG_PRE_TOKEN), REMEMBERED // 2))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each whole text. Long texts are worked off a bounded number of pre-tokens at a time."""
        split = [pre_token_pattern(t).findall(t) if t and len(t) < LONG_TEXT else [] for t in texts]
        self._learn(set(chain.from_iterable(split)))
        found = [b"".join(map(self.known.__getitem__, pre_tokens)) for pre_tokens in split]
        for i, text in enumerate(texts):
            if text and len(text) >= LONG_TEXT:
                matches, parts = pre_token_pattern(text).finditer(text), []
                while part := [m.group() for m in islice(matches, AT_ONCE)]:
                    self._forget()
                    self._learn(set(part))
                    parts.append(b"".join(map(self.known.__getitem__, part)))
                found[i] = b"".join(parts)
        self._forget()
        return found

    def decode_batch(self, packed: pa.Array) -> pa.Array:
        """The bytes that each row of packed ids stands for."""
        packed = pc.fill_null(packed, b"")
        bounds = np.r_[0, np.cumsum(np.asarray(pc.binary_length(packed), np.int64) // 4)].astype(np.int32)
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), self.tokens.take(pa.array(ids))), b"")


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> ByteCodec:
    """The worker's codec for this model; later tasks go on with what it remembers."""
    return ByteCodec(model)


def read_ranks(path: str) -> bytes:
    """The model for the rank file at ``path``."""
    with open(path, "rb") as f:
        return piece_model(f.read())


def _encoded(codec: ByteCodec, texts: pa.Array) -> list[pa.Array]:
    ids = pa.array(codec.encode(texts.to_pylist()), pa.binary())
    return [ids, pa.array(np.asarray(pc.binary_length(ids), np.int64) // 4)]


ENCODED = {"ids": T.BinaryType(), "n_tokens": T.LongType()}
DECODED = {"decoded": T.BinaryType()}


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the packed ``ids`` of every whole text and their number, ``n_tokens``."""
    model = read_ranks(ranks_file)
    return map_column(docs, text, SLICE_BYTES, ENCODED, lambda: lambda texts: _encoded(shared_codec(model), texts))


def decode_documents(encoded: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the bytes that its packed ids stand for, as ``decoded``."""
    model = read_ranks(ranks_file)
    return map_column(encoded, ids, SLICE_PACKED, DECODED, lambda: lambda packed: [shared_codec(model).decode_batch(packed)])


def encode_and_decode(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Both of the above in one step, with one Python worker for each task."""
    model = read_ranks(ranks_file)

    def both(texts: pa.Array) -> list[pa.Array]:
        encoded = _encoded(shared_codec(model), texts)
        return [*encoded, shared_codec(model).decode_batch(encoded[0])]

    return map_column(docs, text, SLICE_BYTES, ENCODED | DECODED, lambda: both)
