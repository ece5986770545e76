"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_BYTES = 65_536
GRAIN = 1_000_000_000


def bucket(doc_id: Column, n: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``n``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(n))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple]:
    """At most ``per_label`` (text, label) pairs for every label.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. The ids are drawn
    first, by a hash, so that only the texts of the sample are moved. Texts over
    ``SAMPLE_BYTES`` are not used for fitting.
    """
    named = labels.na.drop()
    counts = named.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(GRAIN))
    # A hash draws a few more or less than asked for; the rest is cut below.
    chosen = named.join(F.broadcast(counts), "label").filter(place < F.lit(per_label) / F.col("n") * GRAIN).select("doc_id", "label").distinct()
    drawn = chosen.collect()
    if not drawn:
        return []
    ids = docs.sparkSession.createDataFrame(drawn, chosen.schema)
    texts = docs.filter(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(ids), "doc_id").select(place.alias("place"), "doc_id", "text", "label").collect()
    found: dict = {r.label: [] for r in drawn}
    for r in sorted(texts, key=lambda r: (r.place, str(r.doc_id), r.text)):
        if len(found[r.label]) < per_label:
            found[r.label].append((r.text, r.label))
    return [pair for pairs in found.values() for pair in pairs]
