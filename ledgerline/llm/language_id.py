"""Languages of words in mixed text, by a linear-chain conditional random field.

Every word gets scores from its byte trigrams, its first and last letters and
the word itself. Learned transitions tie neighbouring words together, and
forward-backward gives each word's probability for each language. A text's
language is the one with the highest mean probability over its words.

The model is fitted on at most ``DOCS_PER_LANGUAGE`` texts for each language,
from which about ``WORDS_PER_LANGUAGE`` words are drawn.
Their words are joined into sequences that change language now and then, from
which the transitions are learned. It is then sent to all tasks; it takes 1 MB
for each language. Long texts are cut into pieces that overlap by ``CONTEXT`` words.

Defined cases: null texts and texts without letters get ``und`` with score 0, as
does everything when no labelled text is given. Repeated rows give repeated
results. The input's columns pass through; ``lang_pred`` and ``score`` replace
columns of those names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.words import SLICE_BYTES, flat_words, small_batches

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 300
WORDS_PER_LANGUAGE = 15_000
STEPS = 30
LEAST_PASSES = 3
BATCH_CELLS = 4096
LENGTH = 64
MEAN_RUN = 16
PIECE = 256
CONTEXT = 32
TABLE_BITS = 18


def _slots(code: np.ndarray, kind: int) -> np.ndarray:
    """Places of features in the weight table."""
    x = (code.astype(np.uint64) + np.uint64(kind << 56)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of distinct words and the word each belongs to, in word order."""
    marked = pc.binary_join_element_wise(b"\x02", words.cast(pa.binary()), b"\x03", b"")
    n = len(marked)
    ends = np.cumsum(np.asarray(pc.binary_length(marked), np.int64))
    data = np.frombuffer(b"".join(marked.to_pylist()), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(n), np.diff(np.r_[0, ends]))
    at = np.arange(len(data))
    gram = np.flatnonzero(at + 3 <= ends[owner])
    three = data[gram] | data[gram + 1] << np.uint64(8) | data[gram + 2] << np.uint64(16)
    first, last = np.r_[0, ends[:-1]], ends - 1
    long = np.flatnonzero(ends - first >= 5)
    affix = lambda start: sum(data[start + k] << np.uint64(8 * k) for k in range(4))
    lexicon = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False) & np.uint64((1 << 56) - 1)
    slots = np.r_[_slots(three, 1), _slots(affix(first[long]), 2), _slots(affix(last[long] - 3), 3), _slots(lexicon, 4)]
    return slots, np.r_[owner[gram], long, long, np.arange(n)]


def _sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, values[:, k], n) for k in range(values.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every word of padded sequences (sequence, place, language), and with ``count`` the expected transitions."""
    n, steps, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions).astype(emit.dtype)
    alpha, beta = np.empty_like(emit), np.ones_like(emit)
    alpha[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = (alpha[:, t - 1] @ move) * emit[:, t]
        alpha[:, t] = a / a.sum(axis=1, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(steps - 2, -1, -1):
        inside = (t + 1 < lengths)[:, None]
        onward = emit[:, t + 1] * beta[:, t + 1]
        b = onward @ move.T
        beta[:, t] = np.where(inside, b / b.sum(axis=1, keepdims=True), 1.0)
        if count:
            scale = (alpha[:, t] * b).sum(axis=1, keepdims=True)
            expected += move * ((alpha[:, t] * (inside / scale)).T @ onward)
    marginals = alpha * beta
    return marginals / marginals.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        slots, owner = features(words)
        return _sums(owner, self.weights[slots], len(words))

    def label_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every word's probability for each language, and the words of each text."""
        words, counts = flat_words(pc.utf8_lower(texts), lower=False)
        k = len(self.languages)
        if not len(words):
            return np.zeros((0, k)), counts
        coded = words.dictionary_encode()
        scores = self.word_scores(coded.dictionary).astype(np.float32)[np.asarray(coded.indices)]
        # Pieces of long texts, each with the words around it as context.
        pieces = -(-counts // PIECE)
        text = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin, end = (np.cumsum(counts) - counts)[text], np.cumsum(counts)[text]
        own = begin + number * PIECE
        start, stop = np.maximum(begin, own - CONTEXT), np.minimum(end, own + PIECE + CONTEXT)
        out = np.empty((len(words), k))
        by_length = np.argsort(stop - start)
        for part in np.array_split(by_length, max(1, len(by_length) * max(4, k) // 2048)):
            length = stop[part] - start[part]
            at = start[part][:, None] + np.arange(length.max())
            inside = at < stop[part][:, None]
            found, _ = forward_backward(np.where(inside[:, :, None], scores[np.minimum(at, len(words) - 1)], np.float32(0)), self.transitions, length)
            wanted = inside & (at >= own[part][:, None]) & (at < own[part][:, None] + PIECE)
            out[at[wanted]] = found[wanted]
        return out, counts

    def label_texts(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probabilities, counts = self.label_words(texts)
        mean = _sums(np.repeat(np.arange(len(counts)), counts), probabilities, len(counts)) / np.maximum(counts, 1)[:, None]
        letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False), bool)
        best = mean.argmax(axis=1)
        return [self.languages[b] if x else UNDETERMINED for b, x in zip(best, letters, strict=True)], np.where(letters, np.clip(mean.max(axis=1), 0, 1), 0.0)


def fit(sample: list[tuple[str, str]], seed: int = 1) -> LanguageModel:
    """A model from (text, language) pairs."""
    languages = sorted({language for _, language in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    k, rng = len(languages), np.random.default_rng(seed)
    pools = [flat_words(pc.utf8_lower(pa.array([t for t, own in sample if own == language], pa.string())), lower=False)[0] for language in languages]
    coded = pa.concat_arrays(pools).dictionary_encode()
    numbers = np.split(np.asarray(coded.indices, np.int64), np.cumsum([len(p) for p in pools])[:-1])
    filled = [i for i, p in enumerate(numbers) if len(p)]
    if not filled:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    # Runs of one language each, taken from the texts and joined.
    words, labels, total = [], [], 0
    while total < WORDS_PER_LANGUAGE * len(filled):
        language = int(rng.choice(filled))
        start, length = rng.integers(len(numbers[language])), rng.geometric(1 / MEAN_RUN)
        words.append(numbers[language][start : start + length])
        labels.append(np.full(len(words[-1]), language))
        total += len(words[-1])
    n = total // LENGTH
    words, labels = (np.concatenate(x)[: n * LENGTH].reshape(n, LENGTH) for x in (words, labels))
    model = LanguageModel(languages, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k)))
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    # Batches shrink as languages are added, so that the memory for a step stays the same.
    batches = []
    for part in np.array_split(np.arange(n), -(-n // max(32, BATCH_CELLS // k))):
        used, at = np.unique(words[part], return_inverse=True)
        slots, owner = features(coded.dictionary.take(pa.array(used)))
        batches.append((labels[part], at.reshape(len(part), LENGTH), len(used), owner, *np.unique(slots, return_inverse=True)))
    for _ in range(max(LEAST_PASSES, -(-STEPS // len(batches)))):
        for truth, at, n_used, owner, touched, slot in batches:
            moves = np.zeros((k, k))
            np.add.at(moves, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            weights = model.weights[touched]
            scores = _sums(owner, weights[slot], n_used)
            marginals, expected = forward_backward(scores[at], model.transitions, np.full(len(at), LENGTH), count=True)
            by_word = _sums(at.ravel(), (np.eye(k)[truth] - marginals).reshape(-1, k), n_used)
            slopes = [_sums(slot, by_word[owner], len(touched)) - 0.01 * weights, moves - expected - 0.01 * model.transitions]
            for value, slope, square, rows in zip((model.weights, model.transitions), slopes, squares, (touched, slice(None)), strict=True):
                square[rows] += slope**2
                value[rows] += 0.3 * slope / np.sqrt(square[rows])
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text."""
    rest = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words' probabilities take memory for every language.
        for batch in small_batches(batches, text, 4 * SLICE_BYTES // max(4, len(model.languages))):
            part = dict(zip(batch.schema.names, batch.columns, strict=True))
            languages, scores = shared.value.label_texts(part[text])
            yield pa.RecordBatch.from_arrays([*[part[f.name] for f in rest], pa.array(languages, pa.string()), pa.array(scores)], [*[f.name for f in rest], "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*rest]).add("lang_pred", "string").add("score", "double"))
