"""Toxicity as a compression distance between two zstandard dictionaries.

Both dictionaries hold the same text of ordinary documents. The toxic one also
holds the pieces of toxic documents that ordinary ones lack: words, and
beginnings that many words share. Where it has those, the ordinary one has zero
bytes. Whole toxic passages would bring their ordinary prose along, whose chance
matches outweigh the insults. A window without such pieces compresses to the
same length with both; one with toxic language gets shorter with the toxic
dictionary. A text's distance is what its strongest windows save.

The model is fitted on at most ``DOCS_PER_LABEL`` texts for each label. Each half
of them is scored with dictionaries from the other half, which calibrates the
score: the part of texts labelled toxic among those at such a distance. It never
falls as the distance grows.

Defined cases: null and empty texts have distance 0. Without labelled texts of
both kinds every score is 0. Repeated rows give repeated results and an empty
table an empty one. The input's columns pass through; ``distance`` and ``score``
replace columns of those names.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.words import small_batches

DOCS_PER_LABEL = 1500
WINDOW_BYTES = 200
OVERLAP_BYTES = 20
ORDINARY_BYTES = 32_768
TOXIC_BYTES = 8_192
# How much less likely than one in all pieces a piece's spread over the classes has to be (natural logarithm).
DOUBT = 3
# The least part of a piece's passages that has to be toxic, and the part of a beginning's passages that a longer piece has to keep.
PURE = 0.8
WHOLE = 0.8
PAD = 16
BEGINNINGS = (4, 5, 6, 7)
MATCH = 5
STRONGEST = 2
WORD = re.compile(r"[^\W\d_]{3,}")


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    # The score for each whole distance; the last one holds for all above.
    scores: list[float]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        # Shorter matches are mostly parts of words, which toxic and ordinary ones share. Longer ones would miss a short word before punctuation.
        settings = zstandard.ZstdCompressionParameters(window_log=17, hash_log=17, chain_log=16, search_log=4, min_match=MATCH, target_length=1, strategy=zstandard.STRATEGY_FAST, write_content_size=False)
        made = []
        for content in (self.ordinary, self.toxic):
            book = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            book.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=book, compression_params=settings))
        return tuple(made)


def windows(text: str | None) -> list[bytes]:
    """The whole text in windows that overlap, so that no word is cut in all of them."""
    data = (text or "").lower().encode()
    step = WINDOW_BYTES - OVERLAP_BYTES
    return [data[i : i + WINDOW_BYTES] for i in range(0, max(1, len(data) - OVERLAP_BYTES), step)]


def distance(text: str | None, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> int:
    """The bytes that the toxic dictionary saves in the ``STRONGEST`` windows where it saves most."""
    return max(0, sum(heapq.nlargest(STRONGEST, (len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text)))))


def _pieces(texts: list[str]) -> tuple[Counter, int]:
    """In how many distinct passages of five words each piece occurs, as the middle word's beginning or all of it, and the passages' number.

    Copies of a text have the same passages, so they count once.
    """
    passages = set()
    for text in texts:
        words = ["", "", *WORD.findall(text.lower()), "", ""]
        passages.update(zip(*[words[i:] for i in range(5)], strict=False))
    found = Counter()
    for _, _, word, _, _ in passages:
        found.update({f" {word[:n]}" for n in BEGINNINGS if n < len(word)})
        found[f" {word} "] += 1
    return found, len(passages)


def telling_pieces(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Pieces of toxic texts that the ordinary ones lack or hardly have, the most telling first.

    A piece counts if chance would hardly deal its passages to the two classes like
    this, given how many pieces were looked at.
    """
    (seen, n_toxic), (usual, n_ordinary) = _pieces(toxic), _pieces(ordinary)
    if not n_toxic or not n_ordinary:
        return []
    chance, doubt = n_toxic / (n_toxic + n_ordinary), log(len(seen)) + DOUBT
    found: dict[str, float] = {}
    for piece in sorted(seen, key=len):
        a, b = seen[piece], usual[piece]
        part = a / (a + b)
        if part > max(chance, PURE):
            surprise = a * log(part / chance) + (b * log((1 - part) / (1 - chance)) if b else 0)
            shorter = next((piece[:n] for n in range(len(piece) - 1, BEGINNINGS[0], -1) if piece[:n] in found), None)
            if surprise > doubt and (shorter is None or a >= WHOLE * seen[shorter]):
                found.pop(shorter, None)
                found[piece] = surprise
    return sorted(found, key=found.get, reverse=True)


def _train(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary."""
    # The compressor remembers every third position of a dictionary, so each piece stands at three of them, one after another.
    pieces = [piece.encode() for piece in telling_pieces(toxic, ordinary)]
    chosen = b"".join(reversed([(p + b" " * ((1 - len(p)) % 3)) * 3 for p in pieces]))[-TOXIC_BYTES:]
    # Equal shares of the texts, so that one long text does not fill the dictionary.
    share = max(64, ORDINARY_BYTES // max(1, len(ordinary)))
    usual = b" ".join(t.lower().encode()[len(t) // 2 :][:share] for t in ordinary)[-ORDINARY_BYTES:]
    # The compressor does not look up the last bytes of a dictionary.
    return usual + bytes(len(chosen) + PAD), usual + chosen + bytes(PAD)


def rising_share(toxic: list[int], ordinary: list[int]) -> list[float]:
    """The toxic part at each distance, pooling neighbours where it would fall (isotonic regression)."""
    pools: list[list[int]] = []
    for a, b in zip(toxic, ordinary, strict=True):
        pools.append([a, a + b, 1])
        while len(pools) > 1 and pools[-2][0] * max(1, pools[-1][1]) >= pools[-1][0] * max(1, pools[-2][1]):
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    # One text of doubt keeps small pools from certainty; it must not make the score fall.
    return list(accumulate((a / (n + 1) for a, n, width in pools for _ in range(width)), max))


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """A model from (text, 1 if toxic else 0) pairs.

    Each half of the sample is scored with dictionaries from the other half, which
    calibrates the score; the dictionaries in use are trained on both.
    """
    groups = [sorted({t for t, label in sample if (label == 1) == toxic}) for toxic in (True, False)]
    halves = [(g[::2], g[1::2]) for g in groups]
    if any(not half for pair in halves for half in pair):
        return ToxicityModel(b"", b"", [0.0])
    found = [Counter(), Counter()]
    for known, scored in ((0, 1), (1, 0)):
        pair = ToxicityModel(*_train(halves[0][known], halves[1][known]), [0.0]).compressors()
        for counts, half in zip(found, halves, strict=True):
            counts.update(distance(t, *pair) for t in half[scored])
    scores = rising_share(*([f[d] for d in range(max(max(f) for f in found) + 1)] for f in found))
    return ToxicityModel(*_train(*groups), scores)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``distance`` and ``score`` (0 to 1) for every whole text."""
    rest = [f for f in docs.schema.fields if f.name not in ("distance", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        pair = model.compressors() if model.ordinary else None
        for batch in small_batches(batches, text):
            part = dict(zip(batch.schema.names, batch.columns, strict=True))
            found = [distance(t.as_py(), *pair) if pair else 0 for t in part[text]]
            scores = [model.scores[min(d, len(model.scores) - 1)] for d in found]
            yield pa.RecordBatch.from_arrays([*[part[f.name] for f in rest], pa.array(found, pa.int64()), pa.array(scores, pa.float64())], [*[f.name for f in rest], "distance", "score"])

    return docs.mapInArrow(run, T.StructType([*rest]).add("distance", "long").add("score", "double"))
