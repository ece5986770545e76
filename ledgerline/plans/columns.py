"""Column-level jobs: provenance, technical columns, views and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import columns as c
from ledgerline.sources.tables import config_row, read_table

PERSONA_COLUMNS = ["doc_num", "item_num", "fiscal_yr_period", "company_code", "profit_center", "customer_id", "net_sales", "gross_profit"]


def stamp_provenance(spark: SparkSession, tables_dir: str, job_id: str = "job-3", run_id: str = "run-3") -> DataFrame:
    """Landed lines stamped with the stage's job and run ids."""
    return c.stamp_provenance(read_table(spark, tables_dir, "copa_landing"), job_id, run_id)


def drop_technical_columns(spark: SparkSession, tables_dir: str, route: str = "bronze") -> DataFrame:
    """Landed lines without the columns the route does not carry forward."""
    return c.drop_technical_columns(read_table(spark, tables_dir, "copa_landing"), route)


def business_columns(spark: SparkSession, tables_dir: str, housekeeping: str = "day,hr,pipeline_name,source_file") -> DataFrame:
    """Landed lines reduced to their business columns."""
    return c.business_columns(read_table(spark, tables_dir, "copa_landing"), housekeeping)


def stamp_business_context(spark: SparkSession, tables_dir: str, dataset_id: int = 201) -> DataFrame:
    """Change rows with the dataset's business unit, segment and source system."""
    cfg = config_row(read_table(spark, tables_dir, "pipeline_config"), dataset_id)
    return c.stamp_business_context(read_table(spark, tables_dir, "fact_changes"), cfg["business_unit"], cfg["segment_name"], cfg["source_system_name"])


def persona_view(spark: SparkSession, tables_dir: str, name: str = "actuals_persona_v", columns=PERSONA_COLUMNS) -> DataFrame:
    """A named view over the landed lines exposing one user group's columns."""
    return c.persona_view(read_table(spark, tables_dir, "copa_landing"), columns, name)


def incremental_filter(spark: SparkSession, tables_dir: str, mark: str = "2024-06-01 00:00:00", business_filter: str = "company_code <> 'C999'") -> DataFrame:
    """Landed lines changed at or after the mark that pass the business filter."""
    return c.incremental_filter(read_table(spark, tables_dir, "copa_landing"), "changed_on", mark, business_filter)


def map_columns(source: DataFrame, config, dataset_id: int = 201) -> DataFrame:
    """Rename a source extract's columns by the dataset's column map."""
    cfg = config_row(config, dataset_id)
    return c.map_columns(source, c.parse_column_map(cfg["source_landing_column_map"]))
