"""Running totals over the rows of a group that may hold most of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
WIDTH = 1024


def in_blocks(df: DataFrame, place: str) -> DataFrame:
    """``df`` with a block number: ``WIDTH`` consecutive values of ``place``, nulls in a block before all others."""
    return df.withColumn(BLOCK, F.coalesce(F.floor(F.col(place) / F.lit(WIDTH)).cast("long"), F.lit(-(1 << 62))))


def running(blocked: DataFrame, group: str, order: list[Column], sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None) -> DataFrame:
    """``blocked`` with running sums and running exclusive ors from the group's first row to each row.

    Totals run inside each block; the totals of the blocks before come from a
    table with one row for each block. So the rows of a group are never in one task.
    """
    values = {n: (F.sum, c, lambda a, b: a + b) for n, c in (sums or {}).items()} | {n: (F.bit_xor, c, lambda a, b: a.bitwiseXOR(b)) for n, c in (xors or {}).items()}
    inside = Window.partitionBy(group, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(group, BLOCK).agg(*[f(c).alias(n) for n, (f, c, _) in values.items()])
    before = totals.select(group, BLOCK, *[F.coalesce(f(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n, (f, _, _) in values.items()])
    joined = blocked.withColumns({n: f(c).over(inside) for n, (f, c, _) in values.items()}).join(before, [group, BLOCK])
    return joined.withColumns({n: add(F.col(n), F.col(f"_before_{n}")) for n, (_, _, add) in values.items()}).drop(*[f"_before_{n}" for n in values])
