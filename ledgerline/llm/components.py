"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import with_group_first
from ledgerline.llm.tables import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``u``, ``v``) but the roots themselves; a root is its component's least node.

    Large-star and small-star steps take turns until every node hangs on its
    root. A node's neighbours are never gathered in one place.
    """
    tree = stored(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while (now := _checksum(tree)) != before:
        before = now
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = with_group_first(both, ["u"], F.col("v"), "m").withColumn("m", F.least("u", F.coalesce("m", "v")))
        large = least.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        up = with_group_first(large, ["u"], F.col("v"), "m").withColumn("m", F.coalesce("m", "v"))
        small = up.select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        tree = stored(small.filter("u <> v").distinct(), "edges")
    return tree.select(F.col("u").alias("node"), F.col("v").alias("root"))
