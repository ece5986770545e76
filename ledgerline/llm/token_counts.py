"""Token counts from a two-tier table of pre-token lengths.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes
each alone, so a text's count is the sum over its pre-tokens. The lengths of
frequent pre-tokens are broadcast as a small table. Each Python worker encodes
the others once and remembers them. No pre-token is ever shuffled.

The frequent pre-tokens come from at most ``SAMPLE_TEXTS`` texts of at most
``SAMPLE_BYTES`` each. They change the speed only, never a count.

Defined cases: null and empty texts have no tokens. Special tokens written in a
text count as the library's default has it. Other columns pass through.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.tables import column

SAMPLE_TEXTS = 1000
SAMPLE_BYTES = 65_536
FREQUENT = 65_536
REMEMBERED = 1_000_000
LONG_TEXT = 1_000_000

# The split pattern of byte-level BPE.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII texts, which Python's own engine splits in half the time.
ASCII_PRE_TOKEN = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# Characters outside these ranges may be letters in one Unicode version and unassigned in another. Texts with such characters are encoded whole.
NOT_SETTLED = regex.compile(r"[^\u0000-\u0557\u0590-\u087F\u0900-\u0C5B\u1E00-\u208E\u20A0-\uA7CD\uAC00-\uFFFF\U0001F000-\U0001FAFF]")


class PreTokenLengths(dict):
    """Pre-token to number of tokens; unknown ones are encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.frequent)
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n


class TokenCounter:
    """Counts a text's tokens with the tokenizer given as JSON text."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None):
        settings = json.loads(tokenizer_json)
        split = settings["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or settings["normalizer"]:
            raise ValueError("token counts by pre-token need a byte-level BPE tokenizer without normaliser and prefix space")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in settings["added_tokens"]]
        self.lengths = PreTokenLengths(self.tokenizer, frequent or {})

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        ascii_only = text.isascii()
        if any(t in text for t in self.added) or (not ascii_only and NOT_SETTLED.search(text)):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pattern = ASCII_PRE_TOKEN if ascii_only else PRE_TOKEN
        if len(text) > LONG_TEXT:
            return sum(self.lengths[m.group()] for m in pattern.finditer(text))
        return sum(map(self.lengths.__getitem__, pattern.findall(text)))


_counters: dict[str, TokenCounter] = {}


def shared_counter(tokenizer_json: str, frequent: Callable[[], dict[str, int]]) -> TokenCounter:
    """The worker's counter for this tokenizer; later tasks go on with what it remembers."""
    if tokenizer_json not in _counters:
        _counters.clear()
        _counters[tokenizer_json] = TokenCounter(tokenizer_json, frequent())
    return _counters[tokenizer_json]


def frequent_lengths(texts: list[str], tokenizer_json: str, most: int = FREQUENT) -> dict[str, int]:
    """Token counts of the ``most`` frequent pre-tokens of ``texts``."""
    seen = Counter(piece for text in texts for piece in PRE_TOKEN.findall(text))
    pieces = [piece for piece, _ in seen.most_common(most)]
    found = Tokenizer.from_str(tokenizer_json).encode_batch(pieces, add_special_tokens=False)
    return {piece: len(e.ids) for piece, e in zip(pieces, found, strict=True)}


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """A column of ``docs``: the number of tokens of every whole text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    short = docs.select(column(text).alias("t")).filter(F.octet_length("t") <= SAMPLE_BYTES).limit(SAMPLE_TEXTS)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_lengths([r.t for r in short.collect()], tokenizer_json)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared_counter(shared.value[0], lambda: shared.value[1])
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(column(text))
