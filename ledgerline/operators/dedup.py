"""De-duplication on business columns.

Duplicates are removed with a ``groupBy`` on the business columns, which Spark
executes with a map-side partial aggregation: copies collapse before the
shuffle, so a hot duplicated row never reaches one reducer in bulk.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.columns import business_column_names


def dedup_business_rows(df: DataFrame, housekeeping: Iterable[str]) -> DataFrame:
    """One row per distinct business-column combination (NULL equals NULL).

    The survivor carries the greatest housekeeping tuple, compared in the
    given column order, so the result does not depend on read order.
    """
    housekeeping = [c for c in df.columns if c.lower() in {h.lower() for h in housekeeping}]
    business = business_column_names(df, housekeeping)
    if not housekeeping:
        return df.dropDuplicates(business)
    survivor = F.max(F.struct(*[F.col(f"`{c}`") for c in housekeeping])).alias("_hk")
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in business]).agg(survivor)
    return grouped.select(*[F.col(f"`{c}`") for c in business], *[F.col(f"_hk.`{c}`") for c in housekeeping]).select(
        *[F.col(f"`{c}`") for c in df.columns]
    )


def dedup_counts_by_run(df: DataFrame, housekeeping: Iterable[str], run_column: str = "day") -> DataFrame:
    """Per run: ``input_rows``, ``distinct_rows`` (distinct business
    combinations within that run) and ``duplicate_rows``."""
    business = business_column_names(df, housekeeping)
    per_combo = df.groupBy(F.col(run_column), *[F.col(f"`{c}`") for c in business]).agg(F.count(F.lit(1)).alias("_n"))
    return per_combo.groupBy(run_column).agg(
        F.sum("_n").cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("input_rows") - F.col("distinct_rows"))


def redelivered_by_file(df: DataFrame, housekeeping: Iterable[str], file_order: Sequence[str] = ("day", "source_file")) -> DataFrame:
    """Per landing file: ``lines`` and ``redelivered_lines``, the lines whose
    business payload already arrived in an earlier file (files ordered by
    ``file_order``; copies within one file are not redeliveries).

    Lines are first counted per (payload, file) with a partial aggregation, so
    copies collapse before any shuffle; the window that finds each payload's
    first file then sees one row per file that carried the payload.
    """
    business = business_column_names(df, housekeeping)
    order = list(file_order)
    per_file = df.groupBy(*[F.col(f"`{c}`") for c in business], *order).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*[F.col(f"`{c}`") for c in business]).orderBy(*order)
    marked = per_file.withColumn("_first", F.row_number().over(w) == 1)
    return marked.groupBy(*order).agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~F.col("_first"), F.col("_n"))), F.lit(0)).cast("bigint").alias("redelivered_lines"),
    )
