"""Joining rows to a value of their group when one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64


def with_lookup(df: DataFrame, keys: list[str], lookup: DataFrame, spread: Column, lanes: int = LANES) -> DataFrame:
    """``df`` left-joined to ``lookup`` (one row for each key), with the rows of a key dealt to ``lanes`` tasks by a hash of ``spread``."""
    dealt = df.withColumn("_lane", F.pmod(F.xxhash64(spread), F.lit(lanes)))
    found = dealt.select(*keys, "_lane").distinct().join(lookup, keys)
    return dealt.join(found, [*keys, "_lane"], "left").drop("_lane")


def with_group_first(df: DataFrame, keys: list[str], order: Column, first: str, lanes: int = LANES) -> DataFrame:
    """``df`` plus ``first``: the least ``order`` of all rows equal in ``keys``,
    or null where the row is alone in its group or a key is null.

    A group's rows are dealt to ``lanes`` sub-groups by a hash of ``order``.
    Each sub-group is reduced before the shuffle, at most ``lanes`` rows of a
    group then meet to find its minimum, and every row joins its own sub-group.
    So no task gets a whole large group.
    """
    dealt = df.withColumns({"_order": order, "_lane": F.pmod(F.xxhash64(order), F.lit(lanes))})
    parts = dealt.na.drop(subset=keys).groupBy(*keys, "_lane").agg(F.min("_order").alias("_least"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    firsts = (
        parts.withColumns({first: F.min("_least").over(group), "_n": F.sum("_n").over(group)})
        .filter("_n > 1")
        .select(*keys, "_lane", first)
    )
    return dealt.join(firsts, [*keys, "_lane"], "left").drop("_order", "_lane")
