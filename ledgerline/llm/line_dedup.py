"""Removing passages that repeat across a corpus, by windows of up to three lines.

Every three consecutive lines of a text (blank ones aside) form a window, and so
do one or two lines of more than ``PASSAGE_WORDS`` words together. Lines are
compared whole: a passage inside lines that differ elsewhere is not found.
A window found before, in a text with a smaller id or earlier in the
same text, is a later occurrence. The lines under later occurrences are merged
into spans and removed; the first occurrence stays.

Defined cases: a null text stays null and takes no part; texts without such
windows stay as they are. Rows equal in id and text count as one document and
are treated alike. An empty table gives an empty result. All columns of the
input stay, with ``text`` cleaned; ``n_lines`` and ``removed`` (spans of line
numbers from 0, ends excluded) replace columns of those names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import with_group_first
from ledgerline.llm.tables import column

PASSAGE_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _windows() -> Column:
    """Hash, first line and last line of the windows of ``_full``, the numbered lines that are not blank.

    A window is left out where two shorter ones cover it: these repeat wherever it does.
    """
    one = F.expr(f"transform(filter(_full, x -> x.n > {PASSAGE_WORDS}), x -> named_struct('h', xxhash64(x.h), 'a', x.i, 'b', x.i))")
    two = F.expr(f"""
        filter(transform(_full, (x, i) -> CASE
          WHEN x.n + get(_full, i + 1).n > {PASSAGE_WORDS} AND least(x.n, get(_full, i + 1).n) <= {PASSAGE_WORDS}
          THEN named_struct('h', xxhash64(x.h, get(_full, i + 1).h), 'a', x.i, 'b', get(_full, i + 1).i) END), w -> w IS NOT NULL)""")
    three = F.expr(f"""
        filter(transform(_full, (x, i) -> CASE
          WHEN i + 2 < size(_full) AND least(x.n, get(_full, i + 2).n) + get(_full, i + 1).n <= {PASSAGE_WORDS}
          THEN named_struct('h', xxhash64(x.h, get(_full, i + 1).h, get(_full, i + 2).h), 'a', x.i, 'b', get(_full, i + 2).i) END), w -> w IS NOT NULL)""")
    return F.concat(one, two, three)


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``_id, _text_hash, removed``: the lines to remove from each document that repeats earlier ones."""
    lines = F.split(column(text), "\n")
    numbered = F.transform(lines, lambda x, i: F.struct(F.xxhash64(F.trim(x)).alias("h"), i.alias("i"), F.regexp_count(x, F.lit(WORD)).alias("n")))
    windows = (
        docs.select(column(doc_id).alias("_id"), F.xxhash64(column(text)).alias("_text_hash"), F.filter(numbered, lambda x: x["n"] > 0).alias("_full"))
        .select("_id", "_text_hash", F.explode(_windows()).alias("w"))
        .select("_id", "_text_hash", "w.*")
    )
    place = F.struct("_id", "_text_hash", "a")
    later = with_group_first(windows, ["h"], place, "_first").filter(F.col("_first") < place)
    covered = later.groupBy("_id", "_text_hash").agg(F.collect_set(F.struct("a", "b")).alias("_windows"))
    numbers = covered.select("_id", "_text_hash", F.array_sort(F.array_distinct(F.flatten(F.transform("_windows", lambda w: F.sequence(w["a"], w["b"]))))).alias("_lines"))
    # Runs of consecutive numbers, found by looking at each one's neighbours only.
    merged = F.expr("""
        zip_with(filter(_lines, (x, k) -> k = 0 OR get(_lines, k - 1) < x - 1),
                 filter(_lines, (x, k) -> k = size(_lines) - 1 OR get(_lines, k + 1) > x + 1),
                 (a, b) -> named_struct('a', a, 'b', b + 1))""")
    return numbers.select("_id", "_text_hash", merged.alias("removed"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat earlier passages, plus ``n_lines`` (before) and ``removed``."""
    keyed = docs.drop("n_lines", "removed").withColumns({"_id": column(doc_id), "_text_hash": F.xxhash64(column(text))})
    spans = repeated_spans(docs, doc_id, text)
    same = keyed["_id"].eqNullSafe(spans["_id"]) & (keyed["_text_hash"] == spans["_text_hash"])
    joined = keyed.join(spans, same, "left").drop("_id", "_text_hash")
    joined = joined.withColumn("_all", F.split(column(text), "\n"))
    # What lies between the removed spans, cut out piece by piece.
    kept = F.expr("""
        flatten(zip_with(concat(array(0), removed.b), concat(removed.a, array(size(_all))), (a, b) -> slice(_all, a + 1, b - a)))""")
    cleaned = F.when(F.col("removed").isNotNull(), F.array_join(kept, "\n")).otherwise(column(text))
    return joined.withColumns({"n_lines": F.size("_all"), text: cleaned, "removed": F.coalesce("removed", F.expr("cast(array() AS array<struct<a: int, b: int>>)"))}).drop("_all")
