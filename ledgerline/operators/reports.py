"""Finance reports over landed actuals: by segment, by hierarchy node, restated.

Every report first reduces the lines to their current state, then sums them to
the grain of its dimension keys. Only those sums, whose number is bounded by the
dimensions and not by the lines, meet the hierarchies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import skew_safe_join
from ledgerline.operators.hierarchy import hierarchy_path, level_columns
from ledgerline.operators.modeling import CURRENT_LINE_ORDER, DOC_KEY, landed_late, latest_per_key, no_null_key

AMOUNT = "decimal(28,2)"


def _sums(measures: Sequence[str]) -> list[Column]:
    return [F.sum(m).cast(AMOUNT).alias(m) for m in measures]


def _labels(labelled: DataFrame, label: str, leaf: str) -> DataFrame:
    """One row per leaf with its label; a repeated leaf keeps the greatest."""
    return labelled.groupBy(F.col("leaf_node").alias(leaf)).agg(F.max(label).alias(label))


def segment_profit(lines: DataFrame, centers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales and profit per segment, account type and fiscal period, each with
    its total since the first period of the year.

    ``centers`` and ``accounts`` are labelled hierarchies. Lines whose center or
    account is no leaf, or a leaf without a label, count under NULL. A sum is
    NULL when all its values are.
    """
    state = latest_per_key(lines, DOC_KEY, (*CURRENT_LINE_ORDER, "profit_center", "gl_account"), ("profit_center", "gl_account", "net_sales", "gross_profit"))
    measures = ("net_sales", "gross_profit")
    sums = state.groupBy("profit_center", "gl_account", "fiscal_yr_period").agg(*_sums(measures))
    tagged = skew_safe_join(sums, _labels(centers, "segment", "_center"), "profit_center", "_center", "left", bound_by=centers)
    tagged = skew_safe_join(tagged, _labels(accounts, "acct_type", "_account"), "gl_account", "_account", "left", bound_by=accounts)
    report = tagged.groupBy("segment", "acct_type", "fiscal_yr_period").agg(*_sums(measures))
    so_far = Window.partitionBy("segment", "acct_type", F.substring("fiscal_yr_period", 1, 4)).orderBy("fiscal_yr_period")
    return report.select("*", *[F.sum(m).over(so_far).cast(AMOUNT).alias(f"ytd_{m}") for m in measures])


def hierarchy_rollup(lines: DataFrame, hier: DataFrame, skip_prefix: str | None = None) -> DataFrame:
    """Lines, sales and profit of every node of the profit-center hierarchy.

    A node is a sequence of names from the root down and holds the leaves whose
    path starts with it. Nodes without lines have a count of 0 and NULL sums;
    lines whose center is no leaf count nowhere.
    """
    state = latest_per_key(lines, DOC_KEY, (*CURRENT_LINE_ORDER, "profit_center"), ("profit_center", "net_sales", "gross_profit"))
    measures = ("net_sales", "gross_profit")
    by_center = state.groupBy("profit_center").agg(F.count(F.lit(1)).alias("_lines"), *_sums(measures))
    path = hierarchy_path(level_columns(hier), skip_prefix)
    paths = hier.select("leaf_node", path.alias("_path")).filter(F.size("_path") > 0)
    prefixes = F.transform(F.sequence(F.lit(1), F.size("_path")), lambda n: F.slice("_path", 1, n))
    held = paths.select("leaf_node", F.explode(prefixes).alias("_node")).distinct()
    joined = held.join(by_center, held["leaf_node"] == by_center["profit_center"], "left")
    return joined.groupBy("_node").agg(
        F.count("leaf_node").alias("leaf_count"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_count"),
        *_sums(measures),
    ).select(F.concat_ws(" > ", "_node").alias("node"), F.size("_node").alias("depth"), "leaf_count", "line_count", *measures)


def restated_periods(lines: DataFrame) -> DataFrame:
    """Each fiscal period's sales as known when its month ended, and as known now.

    One aggregation per document key keeps both states: the latest line of all,
    and the latest of those that landed before the month was over.
    """
    line = F.struct("changed_on", "source_file", "net_sales")
    states = lines.filter(no_null_key(DOC_KEY)).groupBy(*DOC_KEY).agg(
        F.max(line).alias("_now"), F.max(F.when(~F.coalesce(landed_late(), F.lit(False)), line)).alias("_then")
    )
    closed = F.col("_then").isNotNull()

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT)

    return states.groupBy("fiscal_yr_period").agg(
        F.count_if(closed).alias("closing_lines"),
        F.count(F.lit(1)).alias("current_lines"),
        F.count_if(~closed).alias("added_lines"),
        F.count_if(closed & ~F.col("_then.net_sales").eqNullSafe(F.col("_now.net_sales"))).alias("changed_lines"),
        total("_then.net_sales").alias("closing_net_sales"),
        total("_now.net_sales").alias("current_net_sales"),
    ).withColumn("restatement", (F.col("current_net_sales") - F.col("closing_net_sales")).cast("decimal(29,2)"))
