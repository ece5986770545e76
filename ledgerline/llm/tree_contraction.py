"""Totals of every subtree by parallel tree contraction.

Each round rakes and compresses. Rake takes off all leaves and adds their totals
to their parents. Compress takes out nodes with a single child, never two
neighbours at once, and hangs the child on the grandparent; the child carries
what the node would have added. A chain of any length halves each round, so the
number of rounds grows with the logarithm of the tree's size. Nodes taken out
remember their child; following these links, two at a time, gives their totals.

Joins and groups are on nodes or on nodes' parents after adding up, so a node
with very many children is no hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def _priority(level: Column) -> Column:
    """Odd levels go first, then odd multiples of two, and so on; a hash decides between equals."""
    return F.struct(F.bit_count(level.bitwiseAND(-level) - 1), F.xxhash64(level))


def subtree_totals(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """``node`` and each measure summed over the node and all below it.

    ``nodes`` has ``node``, ``parent`` (null for roots), ``level`` (0 for roots,
    more for each step down), ``n_children`` and the measures.
    """
    carried = [f"_up_{m}" for m in measures]
    levels = nodes.withColumn("parent_level", F.col("level") - 1).withColumns({c: F.lit(0).cast("long") for c in carried})
    tree, rounds = levels.select("node", "parent", "level", "parent_level", "n_children", *measures, *carried), []
    while True:
        leaf = F.col("n_children") == 0
        below = tree.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("_raked"),
            *[F.sum(F.when(leaf, F.col(m) + F.col(c))).alias(f"_add_{m}") for m, c in zip(measures, carried, strict=True)],
            F.min(F.when(~leaf, F.struct("level", "node", *carried))).alias("child"),
        )
        raked = tree.withColumn("_leaf", leaf).join(below, "node", "left").withColumns(
            {"n_children": F.col("n_children") - F.coalesce("_raked", F.lit(0)), **{m: F.col(m) + F.coalesce(f"_add_{m}", F.lit(0)) for m in measures}}
        )
        own = _priority(F.col("level"))
        in_chain = (F.col("n_children") == 1) & F.col("parent").isNotNull() & (own < _priority(F.col("parent_level"))) & (own < _priority(F.col("child.level")))
        state = F.when(F.col("_leaf"), "leaf").when(in_chain, "chain").otherwise("open")
        done = stored(raked.select(*tree.columns, F.when(in_chain, F.col("child")).alias("child"), state.alias("state")), "contracted")
        rounds.append(done)
        rest = done.filter("state = 'open'")
        if rest.isEmpty():
            break
        skipped = done.filter("state = 'chain'").select(
            F.col("child.node").alias("node"), F.col("parent").alias("_parent"), F.col("parent_level").alias("_parent_level"), *[(F.col(m) + F.col(c)).alias(f"_skip_{m}") for m, c in zip(measures, carried, strict=True)]
        )
        tree = rest.join(skipped, "node", "left").select(
            "node",
            F.coalesce("_parent", "parent").alias("parent"),
            "level",
            F.coalesce("_parent_level", "parent_level").alias("parent_level"),
            "n_children",
            *measures,
            *[(F.col(c) + F.coalesce(f"_skip_{m}", F.lit(0))).alias(c) for m, c in zip(measures, carried, strict=True)],
        )
    return _expand(reduce(DataFrame.unionByName, rounds).filter("state <> 'open'"), measures)


def _expand(taken: DataFrame, measures: list[str]) -> DataFrame:
    """The totals of all nodes: leaves had theirs when they were raked, chain nodes add their own to their child's."""
    links = taken.select("node", F.col("child.node").alias("via"), *[(F.col(m) + F.coalesce(F.col(f"child._up_{m}"), F.lit(0))).alias(m) for m in measures])
    while True:
        links = stored(links, "expanded")
        waiting = links.filter("via IS NOT NULL")
        if waiting.isEmpty():
            return links.drop("via")
        target = links.select(F.col("node").alias("via"), F.col("via").alias("_next"), *[F.col(m).alias(f"_more_{m}") for m in measures])
        moved = waiting.join(target, "via").select("node", F.col("_next").alias("via"), *[(F.col(m) + F.col(f"_more_{m}")).alias(m) for m in measures])
        links = links.filter("via IS NULL").unionByName(moved)
