"""From raw documents to token ids: five stages, each stored before the next.

Rows are documents (``doc_id, text, lang, source, n_chars``) until the last
stage, which returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, jaccard_join, line_dedup, quality_rules, sentencepiece_codec
from ledgerline.llm.groups import with_group_first
from ledgerline.llm.jobs import PIECE_MODEL, tokenizer_file
from ledgerline.llm.tables import WHITE_SPACE, corpus_table, stored

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    # The row number keeps the optimizer from moving the filter below the measurements, which would repeat them many times over.
    ledger = quality_rules.quality_ledger(docs, keep=DOCUMENT).withColumn("_row", F.monotonically_increasing_id())
    return ledger.filter(quality_rules.passes("v2") & (F.col("_row") >= 0)).select(*DOCUMENT)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones. A document with nothing left goes."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    left = F.regexp_replace("text", WHITE_SPACE, "") != ""
    changed = F.size("removed") > 0
    return cleaned.filter(~changed | left).select(*[F.when(changed, F.length("text").cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars" else c for c in DOCUMENT])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id, or any if none has an id.

    Rows equal in id and text are one document; rows that share only the id, or have none, are documents of their own.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.near_duplicates(keyed, doc_id="_key").select("_key", "component_id").distinct()
    members = keyed.select("doc_id", "_key").distinct().join(groups, "_key")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    others = with_group_first(members, ["component_id"], place, "_first").filter(F.col("_first") < place).select("_key")
    return keyed.join(others, "_key", "left_anti").dropDuplicates(["_key"]).select(*DOCUMENT)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    found = decontamination.find_benchmark(docs, corpus_table(spark, sf_dir, "benchmark", "item_id", "text"))
    return found.filter(F.size("items") == 0).select(*DOCUMENT)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, with a check that they decode to its text."""
    return sentencepiece_codec.encode_and_decode(docs, tokenizer_file(PIECE_MODEL)).select("doc_id", "lang", "source", "n_ids", "ids", "lossless", "parity")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding and decoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, sf_dir, "documents", *DOCUMENT)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
