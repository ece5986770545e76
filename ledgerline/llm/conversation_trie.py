"""The prefix trie of a table of conversations.

Conversations that begin with the same turns share the nodes of these turns. The
trie shows how much of a corpus is repeated context, and where conversations
branch or end. A node is a distinct sequence of first turns; the root is the
empty one.

A node is recognised by two 64-bit hashes over its turns and their positions,
kept as running totals, so that no conversation has to be in one task. What
holds for whole subtrees comes from ``tree_contraction``.

Defined cases: turns go in order of ``turn``, null first, and equal ones in an
order that depends on their role and text only. A null role or text is empty.
Repeated rows are repeated turns. Rows without a conversation id take no part.
Conversations without turns count if ``conversations`` names them; they end at
the root. Without any conversation the trie is empty. Only the columns named
here are read, so others cannot clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.digests import joined_sha256
from ledgerline.llm.groups import with_lookup
from ledgerline.llm.running import in_blocks, running
from ledgerline.llm.tables import stored
from ledgerline.llm.tree_contraction import subtree_totals

# Conversation ids are joined to text in parts of so many consecutive ids.
IDS_IN_PART = 65_536


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b`` for every turn (the hashes of all turns up to it), those without it, and the text's bytes."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said).alias("y"), F.octet_length(said[1]).cast("long").alias("n_bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    placed = running(in_blocks(hashed, "turn"), "conv_id", order, sums={"depth": F.lit(1)})
    placed = placed.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")})
    summed = running(placed, "conv_id", [F.col("depth")], xors={"a": F.col("x"), "b": F.col("y")})
    return summed.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "n_bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` (the least conversation through the node) and ``depth`` name the
    node, ``parent_conv_id`` its parent. ``n_convs`` conversations go through it,
    ``n_children`` nodes follow it. ``n_leaves`` and ``saved_bytes`` are totals of
    its subtree: nodes without children, and the bytes of text that need not be
    stored or computed again because later conversations share the node.
    ``ends_sha256`` is the digest of the ids of conversations that end here.
    """
    prefixes = _prefixes(turns)
    ids = turns.select(F.col("conv_id").cast("long"))
    ids = (ids if conversations is None else ids.unionByName(conversations.select(F.col("conv_id").cast("long")))).na.drop().distinct()
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    starts = ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("parent_a"), none.alias("parent_b"), zero.alias("n_bytes"))
    steps = stored(prefixes.unionByName(starts), "prefixes")
    key = ["depth", "a", "b"]

    nodes = steps.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "n_bytes")])
    nodes = stored(nodes, "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    linked = with_lookup(nodes, ["depth", "parent_a", "parent_b"], parents, F.col("conv_id"))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = stored(linked.join(children, key, "left").na.fill(0, ["n_children"]), "trie")

    measured = tree.select(
        F.struct("depth", "conv_id").alias("node"),
        F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))).alias("parent"),
        F.col("depth").alias("level"),
        "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"),
    )
    totals = subtree_totals(measured, ["n_leaves", "saved_bytes"]).select("node.*", "n_leaves", "saved_bytes")

    last = steps.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    part = F.floor(F.col("conv_id") / IDS_IN_PART).alias("part")
    listed = last.groupBy(*key, part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = joined_sha256(listed, key, "part", "ids", ",", "ends_sha256")
    found = tree.join(totals, ["depth", "conv_id"]).join(ends, key, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
