"""Change feeds: reading increments, applying changes and diffing snapshots.

A change feed is ordinary data with ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``) and ``_commit_version``.
Stored as Parquet partitioned or sorted by version, a read of "everything after
version v" is a pushed-down filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.joins import bounded_broadcast

CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")


def parse_version(value) -> int | None:
    """A stored commit version: None reads everything; a malformed value is an error."""
    if value is None:
        return None
    if isinstance(value, bool):
        raise ValueError(f"malformed commit version: {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if not text.lstrip("-").isdigit():
        raise ValueError(f"malformed commit version: {value!r}")
    return int(text)


def read_changes(feed: DataFrame, after_version=None) -> DataFrame:
    """Change rows committed after ``after_version`` (all rows when None),
    pre-images and repeated deliveries included."""
    v = parse_version(after_version)
    return feed if v is None else feed.filter(F.col("_commit_version") > F.lit(v))


def latest_version(feed: DataFrame) -> DataFrame:
    """``latest_version``: the newest commit version; NULL for an empty feed."""
    return feed.agg(F.max("_commit_version").cast("bigint").alias("latest_version"))


def apply_changes(feed: DataFrame, keys: Sequence[str], values: Sequence[str], max_version=None) -> DataFrame:
    """Current state after each key's last change.

    Pre-images are skipped. Per key, the insert, post-image or delete with the
    highest version decides (a delete wins a tie within one version); a delete
    removes the key. The pick is a ``groupBy`` with a ``max`` over a struct, so
    repeated deliveries collapse map-side before the shuffle.
    """
    rows = feed.filter(F.col("_change_type").isin("insert", "update_postimage", "delete"))
    if max_version is not None:
        rows = rows.filter(F.col("_commit_version") <= F.lit(int(max_version)))
    order = F.when(F.col("_change_type") == "delete", 2).when(F.col("_change_type") == "update_postimage", 1).otherwise(0)
    last = rows.groupBy(*keys).agg(
        F.max(
            F.struct(
                F.col("_commit_version").alias("_last_version"),
                order.alias("_last_rank"),
                F.col("_change_type").alias("_last_type"),
                *[F.col(c).alias(c) for c in values],
            )
        ).alias("_last")
    )
    return last.filter(F.col("_last._last_type") != "delete").select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str], version: int) -> DataFrame:
    """Change rows that turn ``old`` into ``new`` (each unique on ``keys``).

    ``insert`` for keys only in new, ``delete`` for keys only in old, and an
    ``update_preimage``/``update_postimage`` pair for keys whose values differ
    (NULL equals NULL, in keys and values). Instead of a full outer join, the
    two snapshots are unioned and grouped by the key once: grouping treats NULL
    keys as equal, and only one shuffle on the key is needed.
    """
    vals = F.struct(*[F.col(c) for c in values])
    nothing = F.lit(None).cast(old.select(vals.alias("v")).schema["v"].dataType)
    sides = old.select(*keys, vals.alias("_old"), nothing.alias("_new")).unionByName(
        new.select(*keys, nothing.alias("_old"), vals.alias("_new"))
    )
    j = sides.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    in_old, in_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    changed = ~F.col("_old").eqNullSafe(F.col("_new"))

    def image(kind: str, side: str):
        return F.struct(
            *[F.col(k).alias(k) for k in keys],
            *[F.col(f"{side}.{c}").alias(c) for c in values],
            F.lit(kind).alias("_change_type"),
        )

    rows = (
        F.when(in_new & ~in_old, F.array(image("insert", "_new")))
        .when(in_old & ~in_new, F.array(image("delete", "_old")))
        .when(changed, F.array(image("update_preimage", "_old"), image("update_postimage", "_new")))
    )
    out = j.select(F.explode(rows).alias("_r")).select("_r.*")
    return out.withColumn("_commit_version", F.lit(int(version)).cast("bigint"))


def net_effect_by_version(feed: DataFrame, copy_keys: Sequence[str] | None = None) -> DataFrame:
    """Per commit version: ``commit_time``, ``inserts``, ``updates`` (post-images)
    and ``deletes``; repeated deliveries of a row count once.

    ``copy_keys`` names columns that identify a delivered row (rows equal on
    them are copies); by default every column is compared.
    """
    cols = list(copy_keys) if copy_keys else feed.columns
    once = feed.dropDuplicates(cols)
    t = F.col("_change_type")
    return once.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("commit_time"),
        F.count_if(t == "insert").cast("bigint").alias("inserts"),
        F.count_if(t == "update_postimage").cast("bigint").alias("updates"),
        F.count_if(t == "delete").cast("bigint").alias("deletes"),
    )


def source_rows_of_run(source: DataFrame, delivered: DataFrame, column: str = "extract_run_id") -> DataFrame:
    """``source_row_count``: source rows whose run id occurs among the rows a
    target run delivered (a semi join; NULL ids never match)."""
    ids = delivered.select(F.col(column).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    matched = source.join(bounded_broadcast(ids), source[column] == F.col("_id"), "left_semi")
    return matched.agg(F.count(F.lit(1)).cast("bigint").alias("source_row_count"))
