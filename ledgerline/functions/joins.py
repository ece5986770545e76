"""Join helpers that broadcast only sides with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling for broadcasting a lookup side, in rows. Lookup sides here are
# control tables or per-key aggregates of dimensions; above the ceiling the join
# falls back to a shuffle join and adaptive execution handles skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` as is.

    ``bound_by`` names an input whose row count bounds
    ``df``'s (the raw rows ``df`` aggregates); counting that instead avoids
    computing the aggregate once for the check and again for the join.
    """
    n = (bound_by if bound_by is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


# Buckets a hot key's rows are spread over in the salted fallback join.
SALT_BUCKETS = 64


def heavy_keys(df: DataFrame, key: str, buckets: int = SALT_BUCKETS) -> list:
    """Keys holding more than ``1/buckets`` of ``df``'s rows (at most
    ``buckets`` of them can), found in one pass: the roll-up's total comes with
    the counts, and only the largest counts reach the driver."""
    counts = df.select(F.col(key).alias("_k")).rollup("_k").agg(F.count(F.lit(1)).alias("_n"), F.grouping("_k").alias("_total"))
    top = counts.orderBy(F.desc("_total"), F.desc("_n")).limit(buckets + 2).collect()
    total = top[0]["_n"] if top else 0
    return [r["_k"] for r in top[1:] if r["_k"] is not None and r["_n"] * buckets > total]


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Shuffle join that spreads each heavy left key over ``buckets`` tasks.

    Left rows of a heavy key get a bucket from a hash of the whole row (stable
    across task retries), and so do rows without a key, which match nothing; the right rows of that key are repeated once per
    bucket. Other keys join as usual (bucket 0). ``right_key`` must be unique
    per right row group the join is meant to match (as for lookup sides).
    """
    hot = heavy_keys(left, left_key, buckets)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    salted_left = left.withColumn("_lsalt", F.when(F.col(left_key).isNull() | F.col(left_key).isin(hot), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    spread = F.when(F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_rsalt", F.explode(spread))
    cond = (salted_left[left_key] == salted_right[right_key]) & (F.col("_lsalt") == F.col("_rsalt"))
    joined = salted_left.join(salted_right, cond, how)
    return joined.drop("_lsalt", "_rsalt")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    max_rows: int = BROADCAST_MAX_ROWS,
    bound_by: DataFrame | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join a large, possibly skewed ``left`` to a lookup side ``right``:
    broadcast ``right`` when its size is within ``max_rows`` (checked on
    ``bound_by`` when given), otherwise a salted shuffle join."""
    n = (bound_by if bound_by is not None else right).count()
    if n <= max_rows:
        return left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    return salted_join(left, right, left_key, right_key, how, buckets)
