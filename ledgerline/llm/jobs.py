"""Named corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

``documents`` has doc_id, text, lang and source; ``pages`` page_id, url and
html; ``benchmark`` item_id and text; ``labels`` doc_id and toxic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontamination, jaccard_join, language_id, line_dedup, quality_rules, sentencepiece_codec, sharding, token_counts, toxicity, warc
from ledgerline.llm.labelled import bucket, labelled_sample
from ledgerline.llm.tables import corpus_table

BYTE_BPE = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
N_SHARDS = 24
TOXIC_FROM = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its payload's size, digest and record type."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url", "html")
    records = warc.read_archives(warc.write_archives(pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and the verdict of the current policy."""
    ledger = quality_rules.quality_ledger(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v2").alias("kept"),
        "failure_bits",
    )


def place_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, the shards being nearly equal in bytes."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    placed = sharding.shard_documents(checked, N_SHARDS, keep=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs, tokenizer_file(BYTE_BPE, tokenizer_dir)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def clean_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "n_lines", "removed", "text")


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words covered by benchmark phrases, and the items they come from."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    found = decontamination.find_benchmark(docs, corpus_table(spark, tables_dir, "benchmark", "item_id", "text"), reach=decontamination.WINDOW + 2)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "items",
        "near_items",
        "hits",
    )


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether they decode to exactly its text."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    return sentencepiece_codec.encode_and_decode(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir)).select("doc_id", "n_ids", "lossless", "parity", "ids")


def encode_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of byte-level BPE tokens, with digests of its ids and of the bytes that they decode to."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    found = byte_bpe.encode_and_decode(docs, tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the component of near duplicates it belongs to."""
    return jaccard_join.near_duplicates(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language. The fold of documents with crc32(doc_id) mod 4 = 2 is held out from fitting."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = bucket(F.col("doc_id"), 4) == 2
    labels = corpus_table(spark, tables_dir, "documents", "doc_id", "lang").filter(~held_out).withColumnRenamed("lang", "label")
    found = language_id.identify(docs, language_id.fit(labelled_sample(docs, labels, language_id.DOCS_PER_LANGUAGE)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score. The fold of documents with crc32(doc_id) mod 3 = 1 is held out from fitting."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = bucket(F.col("doc_id"), 3) == 1
    labels = corpus_table(spark, tables_dir, "labels", "doc_id", "toxic").filter(~held_out).withColumnRenamed("toxic", "label")
    model = toxicity.fit(labelled_sample(docs, labels, toxicity.DOCS_PER_LABEL))
    found = toxicity.score_documents(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "distance")
