"""Benchmark passages in training text, found through a positional inverted index.

The index is distributed by document: each Arrow batch of documents gets posting
lists (positions in order) for the words that the benchmark uses. The phrases to
find are the benchmark's windows of ``WINDOW`` words, or a whole shorter item.
Each phrase starts from its rarest word in that part of the index; that word's
postings, moved by its offset in the phrase, are intersected with the lists of
the other words, rarest first. So no posting is ever shuffled, and a frequent
word costs nothing unless rare ones stand beside it.

With ``reach`` given, the same lists also answer proximity: every word of the
phrase within so many words of its rarest one, in any order.

The benchmark is sent to all tasks in blocks of at most ``BLOCK_BYTES`` of text,
one pass over the documents for each block (benchmarks usually take one).

Defined cases: null and empty texts have no words, and items without words match
nothing. A null item id counts as the empty name; equal ids count as one item.
Repeated documents give repeated rows. The input's columns pass through;
``n_words``, ``items``, ``near_items`` and ``hits`` replace columns of those names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.tables import column
from ledgerline.llm.words import NOT_ALPHANUMERIC, flat_words, small_batches

WINDOW = 10
# The driver needs about 150 times a block's text for its phrases.
BLOCK_BYTES = 4 << 20
AT_ONCE = 2_000_000
FOUND = "n_words long, items array<string>, near_items array<string>, hits array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of word numbers (-1 beyond a phrase's end)."""

    words: pa.Array
    rows: np.ndarray
    length: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Phrases:
    """The phrases of (item id, text) pairs, each with the items it belongs to."""
    words, counts = flat_words(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC)
    coded = words.dictionary_encode()
    numbers = np.asarray(coded.indices, np.int64)
    owners: dict[tuple[int, ...], set[str]] = {}
    for (name, _), end, n in zip(items, np.cumsum(counts), counts, strict=True):
        for start in range(end - n, max(end - window, end - n) + 1 if n else end - n):
            owners.setdefault(tuple(numbers[start : min(start + window, end)]), set()).add("" if name is None else str(name))
    rows = np.full((len(owners), window), -1, np.int64)
    for row, phrase in zip(rows, owners, strict=True):
        row[: len(phrase)] = phrase
    return Phrases(coded.dictionary, rows, (rows >= 0).sum(axis=1), [sorted(o) for o in owners.values()])


class PositionalIndex:
    """Posting lists of the phrases' words over one batch of texts."""

    def __init__(self, texts: pa.Array, phrases: Phrases):
        words, self.counts = flat_words(texts, NOT_ALPHANUMERIC)
        self.phrases = phrases
        self.ends = np.cumsum(self.counts)
        found = pc.fill_null(pc.index_in(words, value_set=phrases.words), -1)
        self.terms = np.asarray(found, np.int64)
        at = np.flatnonzero(self.terms >= 0)
        self.postings = at[np.argsort(self.terms[at], kind="stable")]
        self.n = np.bincount(self.terms[at], minlength=len(phrases.words))
        self.begin = np.cumsum(self.n) - self.n
        # One sorted list for all words: a word's number, then the position.
        self.keys = self.terms[self.postings] * (len(self.terms) + 1) + self.postings

    def _holds(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the lists of ``term`` have a position from ``low`` to ``high``."""
        base = term * (len(self.terms) + 1)
        i = np.searchsorted(self.keys, base + np.maximum(low, 0))
        return (i < len(self.keys)) & (self.keys[np.minimum(i, len(self.keys) - 1)] <= base + high)

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Phrase, word order (rarest first) and posting of each phrase's rarest word, a bounded number at a time."""
        rows = self.phrases.rows
        if not len(rows) or not len(self.keys):
            return
        often = np.where(rows >= 0, self.n[rows], np.iinfo(np.int64).max)
        order = np.argsort(often, axis=1, kind="stable")
        rarest = rows[np.arange(len(rows)), order[:, 0]]
        some = np.flatnonzero(often.min(axis=1) > 0)
        upto = np.cumsum(self.n[rarest[some]])
        for part in np.split(some, np.searchsorted(upto, np.arange(AT_ONCE, upto[-1] if len(upto) else 0, AT_ONCE))):
            n = self.n[rarest[part]]
            which = np.repeat(part, n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield which, order[which], self.postings[self.begin[rarest[which]] + step]

    def search(self, reach: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Exact matches as (phrase, start), then proximity matches as (phrase, position of the rarest word)."""
        exact, near = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
        for which, order, at in self._candidates():
            text = np.searchsorted(self.ends, at, side="right")
            first, end = self.ends[text] - self.counts[text], self.ends[text]
            start = at - order[:, 0]
            keep = np.flatnonzero((start >= first) & (start + self.phrases.length[which] <= end))
            close = np.arange(len(at)) if reach is not None else keep[:0]
            for k in range(1, self.phrases.rows.shape[1]):
                offset = order[:, k]
                term = self.phrases.rows[which, offset]
                place = start[keep] + offset[keep]
                keep = keep[(term[keep] < 0) | self._holds(np.maximum(term[keep], 0), place, place)]
                if reach is not None:
                    low, high = np.maximum(at - reach, first)[close], np.minimum(at + reach, end - 1)[close]
                    close = close[(term[close] < 0) | self._holds(np.maximum(term[close], 0), low, high)]
            exact.append(np.stack([which[keep], start[keep]]))
            near.append(np.stack([which[close], at[close]]))
        return *np.concatenate(exact, axis=1), *np.concatenate(near, axis=1)

    def text_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, position, side="right")


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _find(texts: pa.Array, before: list[pa.Array] | None, phrases: Phrases, reach: int | None) -> list[pa.Array]:
    """The columns of ``FOUND``, added to what an earlier block found."""
    index = PositionalIndex(texts, phrases)
    phrase, start, near_phrase, at = index.search(reach)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    near: list[set[str]] = [set() for _ in range(len(texts))]
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    if before:
        for i, (a, b, c) in enumerate(zip(*[x.to_pylist() for x in before[1:]], strict=True)):
            items[i].update(a)
            near[i].update(b)
            spans[i] += [(s["start"], s["end"]) for s in c]
    first = index.ends - index.counts
    for p, s, t in zip(phrase.tolist(), start.tolist(), index.text_of(start).tolist(), strict=True):
        items[t].update(phrases.items[p])
        spans[t].append((s - int(first[t]), s - int(first[t]) + int(phrases.length[p])))
    for p, t in zip(near_phrase.tolist(), index.text_of(at).tolist(), strict=True):
        near[t].update(phrases.items[p])
    strings = pa.list_(pa.string())
    return [
        pa.array(index.counts, pa.int64()),
        pa.array([sorted(x) for x in items], strings),
        pa.array([sorted(x) for x in near], strings),
        pa.array([_merge(x) for x in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, reach: int | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` plus its words' number, the benchmark items it holds, those it nearly holds, and the word spans hit.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    added = T.StructType.fromDDL(FOUND) if hasattr(T.StructType, "fromDDL") else T._parse_datatype_string(FOUND)
    names = [f.name for f in added.fields]
    rest = [f for f in docs.schema.fields if f.name not in names]
    found = docs.select(*[column(f.name) for f in rest])
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        chosen = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select(F.col("item_id").cast("string"), "text")
        shared = docs.sparkSession.sparkContext.broadcast(phrases_of([tuple(r) for r in chosen.collect()], window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, again=block > 0) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text):
                part = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
                new = _find(part[text], [part[n] for n in names] if again else None, shared.value, reach)
                yield pa.RecordBatch.from_arrays([*[part[f.name] for f in rest], *new], [*[f.name for f in rest], *names])

        found = found.mapInArrow(run, T.StructType([*rest, *added.fields]))
    return found
