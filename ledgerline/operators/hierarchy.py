"""Flattened hierarchies: paths, rule-based labelling and segment leaves.

A hierarchy row holds its path as level columns (``lvl_1`` is the root) plus a
leaf and two label columns. Path rules name a root and a list of nodes; a rule
applies to a row when the root equals ``lvl_1`` exactly and every rule node is
on the row's path. The highest rule id among applying rules wins.

Labelling is a join on the root. Rules are grouped per root into one array,
sorted by descending id, and that small side is broadcast (after a size check),
so the hierarchy itself is never shuffled; hierarchies have very few roots, and
a shuffle on the root would put nearly every row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast, skew_safe_join
from ledgerline.functions.text import normalise_node, zero_fill


def level_columns(df: DataFrame, prefix: str = "lvl_") -> list[str]:
    """Level columns found by name prefix, in numeric level order."""
    levels = [c for c in df.columns if c.lower().startswith(prefix.lower()) and c[len(prefix):].isdigit()]
    return sorted(levels, key=lambda c: int(c[len(prefix):]))


def hierarchy_path(levels: Sequence[str], skip_prefix: str | None = None) -> Column:
    """The distinct normalised node names on a row's path, in level order.

    NULL levels and levels whose raw value starts with ``skip_prefix``
    (case-sensitive) are dropped; the rest lose CR/LF and edge white space and
    are lower-cased; empty names are dropped; first occurrences are kept.
    """
    raw = F.array(*[F.col(f"`{c}`") for c in levels])
    if skip_prefix:
        kept = F.filter(raw, lambda x: x.isNotNull() & ~x.startswith(skip_prefix))
    else:
        kept = F.filter(raw, lambda x: x.isNotNull())
    names = F.transform(kept, normalise_node)
    return F.array_distinct(F.filter(names, lambda x: x != ""))


def parse_lineage(text: Column) -> Column:
    """Parse a rule's lineage text (a list of single- or double-quoted names)
    into lower-cased names, not trimmed. NULL stays NULL."""
    parsed = F.from_json(text, "array<string>", {"allowSingleQuotes": "true"})
    return F.transform(parsed, lambda x: F.lower(x))


def rules_by_root(rules: DataFrame, label_a: str, label_b: str) -> DataFrame:
    """One row per root: the root and its applicable rules, highest id first.

    Rules with a NULL second label never apply and are left out, and so are
    rules whose lineage text is present but not a list of quoted names (a NULL
    lineage, by contrast, applies to the whole root).
    """
    nodes = parse_lineage(F.col("lineage"))
    readable = F.col("lineage").isNull() | nodes.isNotNull()
    usable = rules.filter(F.col(label_b).isNotNull() & readable).select(
        F.col("parent_node").alias("_root"),
        F.struct(
            F.col("id").alias("id"),
            nodes.alias("nodes"),
            F.col(label_a).alias("a"),
            F.col(label_b).alias("b"),
        ).alias("rule"),
    )
    grouped = usable.groupBy("_root").agg(F.collect_list("rule").alias("_rules"))
    return grouped.select(
        "_root", F.array_sort(F.col("_rules"), lambda x, y: F.when(x.id > y.id, -1).when(x.id < y.id, 1).otherwise(0)).alias("_rules")
    )


def classify_hierarchy(
    hier: DataFrame,
    rules: DataFrame,
    target_a: str,
    target_b: str,
    rule_a: str,
    rule_b: str,
    skip_prefix: str | None = None,
    level_prefix: str = "lvl_",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Label hierarchy rows from path rules.

    ``target_a``/``target_b`` are the hierarchy's label columns (added when
    absent); ``rule_a``/``rule_b`` are the rules' label columns. Rows no rule
    applies to keep their stored labels.
    """
    levels = level_columns(hier, level_prefix)
    root = levels[0]
    for t in (target_a, target_b):
        if t not in hier.columns:
            hier = hier.withColumn(t, F.lit(None).cast("string"))
    out_cols = hier.columns
    by_root = rules_by_root(rules, rule_a, rule_b)
    path = hierarchy_path(levels, skip_prefix)
    joined = skew_safe_join(hier, by_root, root, "_root", "left", broadcast_max_rows, bound_by=rules)
    applying = F.filter(
        F.coalesce(F.col("_rules"), F.array().cast(by_root.schema["_rules"].dataType)),
        lambda r: r["nodes"].isNull() | (F.size(F.array_except(r["nodes"], path)) == 0),
    )
    winner = F.try_element_at(applying, F.lit(1))
    labelled = joined.withColumn("_win", winner).withColumns(
        {
            target_a: F.when(F.col("_win").isNotNull(), F.col("_win.a")).otherwise(F.col(f"`{target_a}`")),
            target_b: F.when(F.col("_win").isNotNull(), F.col("_win.b")).otherwise(F.col(f"`{target_b}`")),
        }
    )
    return labelled.select(*[F.col(f"`{c}`") for c in out_cols])


def segment_leaves(labelled: DataFrame, segment: str, width: int, segment_col: str = "segment", leaf_col: str = "leaf_node") -> DataFrame:
    """``leaf_key``: a segment's distinct leaves (segment compared ignoring case),
    zero-padded to ``width`` without truncation; NULL leaves are dropped."""
    rows = labelled.filter((F.lower(F.col(segment_col)) == segment.lower()) & F.col(leaf_col).isNotNull())
    return rows.select(zero_fill(F.col(leaf_col), width).alias("leaf_key")).distinct()


def filter_by_leaves(
    df: DataFrame,
    key: str,
    leaves: DataFrame,
    leaf_col: str = "leaf_key",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``key`` equals one of the leaves exactly (a semi join).

    The leaf list is broadcast after a size check, so the fact side is not
    shuffled by its skewed key; ``bound_by`` (such as the hierarchy the leaves
    come from) is counted for that check instead of the leaves themselves.
    """
    distinct = leaves.select(F.col(leaf_col).alias("_leaf")).filter(F.col("_leaf").isNotNull()).distinct()
    return skew_safe_join(df, distinct, key, "_leaf", "left_semi", broadcast_max_rows, bound_by=bound_by)


def leaf_coverage(fact: DataFrame, key: str, labelled: DataFrame, label_a: str, label_b: str, leaf_col: str = "leaf_node") -> DataFrame:
    """Per distinct fact key (NULL one group): ``row_count``, whether it is a
    hierarchy leaf, and that leaf's labels."""
    counts = fact.groupBy(F.col(key).alias(key)).agg(F.count(F.lit(1)).alias("row_count"))
    leaves = labelled.filter(F.col(leaf_col).isNotNull()).groupBy(F.col(leaf_col).alias("_leaf")).agg(
        F.max(F.struct(F.col(label_a).alias("a"), F.col(label_b).alias("b"))).alias("_labels")
    )
    joined = counts.join(bounded_broadcast(leaves, bound_by=labelled), counts[key] == leaves["_leaf"], "left")
    return joined.select(
        F.col(key),
        F.col("row_count").cast("bigint"),
        F.col("_leaf").isNotNull().alias("in_hierarchy"),
        F.col("_labels.a").alias(label_a),
        F.col("_labels.b").alias(label_b),
    )
