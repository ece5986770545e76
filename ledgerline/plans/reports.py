"""Finance reports over the landed actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports as r
from ledgerline.plans.hierarchy import SKIP_PREFIX, classify_account_hierarchy, classify_center_hierarchy
from ledgerline.sources.tables import read_table


def segment_profit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and profit by segment, account type and period, with year-to-date totals."""
    lines = read_table(spark, tables_dir, "copa_landing")
    return r.segment_profit(lines, classify_center_hierarchy(spark, tables_dir), classify_account_hierarchy(spark, tables_dir))


def hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every node of the profit-center hierarchy, from the root to the leaves."""
    return r.hierarchy_rollup(read_table(spark, tables_dir, "copa_landing"), read_table(spark, tables_dir, "center_hier"), SKIP_PREFIX)


def restated_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late lines and corrections made of each period's sales after its month ended."""
    return r.restated_periods(read_table(spark, tables_dir, "copa_landing"))
