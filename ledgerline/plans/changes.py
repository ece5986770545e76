"""Change-feed jobs over the silver change feed (``fact_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import changes as c
from ledgerline.operators.columns import rows_of_run as _rows_of_run, run_row_count as _run_row_count
from ledgerline.sources.tables import read_table

KEYS = ["doc_num", "item_num", "fiscal_yr_period"]
VALUES = ["profit_center", "customer_id", "net_sales", "gross_profit", "extract_run_id"]
COPY_KEYS = ["_change_type", "_commit_version", "doc_num", "item_num"]


def read_changes(spark: SparkSession, tables_dir: str, after_version=40) -> DataFrame:
    """Change rows committed after a stored version."""
    return c.read_changes(read_table(spark, tables_dir, "fact_changes"), after_version)


def apply_changes(spark: SparkSession, tables_dir: str, max_version=None) -> DataFrame:
    """The fact's current state after its change feed."""
    return c.apply_changes(read_table(spark, tables_dir, "fact_changes"), KEYS, VALUES, max_version)


def diff_snapshots(spark: SparkSession, tables_dir: str, old_version: int = 30, new_version: int = 50, commit_version: int = 51) -> DataFrame:
    """Changes turning the state at ``old_version`` into the state at ``new_version``."""
    feed = read_table(spark, tables_dir, "fact_changes")
    old = c.apply_changes(feed, KEYS, VALUES, old_version)
    new = c.apply_changes(feed, KEYS, VALUES, new_version)
    return c.diff_snapshots(old, new, KEYS, VALUES, commit_version)


def change_feed_net_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes per commit version, copies counted once."""
    return c.net_effect_by_version(read_table(spark, tables_dir, "fact_changes"), COPY_KEYS)


def rows_of_run(spark: SparkSession, tables_dir: str, run_id: str = "xr-000130") -> DataFrame:
    """Change rows one extract run wrote."""
    return _rows_of_run(read_table(spark, tables_dir, "fact_changes"), run_id)


def run_row_count(spark: SparkSession, tables_dir: str, run_id: str = "xr-000130") -> DataFrame:
    """Number of change rows one extract run wrote."""
    return _run_row_count(read_table(spark, tables_dir, "fact_changes"), run_id)


def source_rows_of_run(spark: SparkSession, tables_dir: str, after_version: int = 40) -> DataFrame:
    """Source rows whose extract run reached the target in the latest gold run."""
    feed = read_table(spark, tables_dir, "fact_changes")
    return c.source_rows_of_run(feed, c.read_changes(feed, after_version))
