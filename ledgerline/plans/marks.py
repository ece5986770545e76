"""High-water-mark jobs: the next extract's lower bound per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import watermarks as w
from ledgerline.operators.changes import latest_version as _latest_version
from ledgerline.operators.columns import parse_column_map, update_by_key as _update_by_key
from ledgerline.operators.maintenance import replace_table
from ledgerline.sources.tables import config_row, read_table
from ledgerline.sources.workspace import Workspace


def watermark_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest load request id of the bex feed."""
    return w.watermark_max(read_table(spark, tables_dir, "bex_feed"), "request_id")


def watermark_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load date of the bex feed as text."""
    return w.watermark_load_date(read_table(spark, tables_dir, "bex_feed"), "src_load_dt")


def watermark_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest validity start and real validity end of the customer dimension."""
    return w.watermark_validity(read_table(spark, tables_dir, "customer_versions"))


def watermark_typed(spark: SparkSession, tables_dir: str, dataset_id: int = 201) -> DataFrame:
    """Typed marks for the copa change time (mapped through the dataset's column
    map) and the bex request id."""
    cfg = config_row(read_table(spark, tables_dir, "pipeline_config"), dataset_id)
    mapping = parse_column_map(cfg["source_landing_column_map"])
    a = w.watermark_typed(read_table(spark, tables_dir, "copa_landing"), "copa_landing", "CHANGED_ON_TS", mapping)
    b = w.watermark_typed(read_table(spark, tables_dir, "bex_feed"), "bex_feed", "request_id", mapping)
    return a.unionByName(b)


def latest_fiscal_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fiscal period ``YYYYPP`` of the landed lines."""
    return w.latest_fiscal_period(read_table(spark, tables_dir, "copa_landing"), "fisc_yr", "accntng_prd", "changed_on")


def watermark_fiscal_lookback(spark: SparkSession, tables_dir: str, dataset_id: int = 201) -> DataFrame:
    """The copa extract mark with the fiscal look-back from the stored period."""
    cfg = config_row(read_table(spark, tables_dir, "pipeline_config"), dataset_id)
    stored = w.parse_stored_period(cfg["source_delta_op"])
    return w.watermark_fiscal_lookback(read_table(spark, tables_dir, "copa_landing"), "fisc_yr", "accntng_prd", "changed_on", stored)


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest commit version of the silver change feed."""
    return _latest_version(read_table(spark, tables_dir, "fact_changes"))


# Source of each delta dataset's mark: dataset id -> (table, column).
MARK_SOURCES = {201: ("copa_landing", "changed_on"), 301: ("bex_feed", "request_id"), 101: ("customer_versions", "changed_on")}


def refreshed_marks(spark: SparkSession, tables_dir: str, sources: dict[int, tuple[str, str]] = MARK_SOURCES) -> DataFrame:
    """``id, mark``: each dataset's new mark, one global aggregate per source."""
    out = None
    for dataset_id, (table, column) in sources.items():
        df = read_table(spark, tables_dir, table)
        one = df.agg(w.mark_text(F.max(column), df.schema[column].dataType).alias("mark")).select(F.lit(dataset_id).alias("_mid"), "mark")
        out = one if out is None else out.unionByName(one)
    return out


def watermark_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New marks for the delta datasets, stored into a copy of the config table."""
    ws = Workspace(spark)
    config = read_table(spark, tables_dir, "pipeline_config")
    table = ws.table("control.pipeline_config")
    config.write.format("parquet").option("path", ws.table_path("control.pipeline_config")).saveAsTable(table)
    marks = F.broadcast(refreshed_marks(spark, tables_dir))
    current = spark.table(table)
    updated = current.join(marks, current["id"] == marks["_mid"], "left").select(
        *[F.when(F.col("_mid").isNotNull(), F.col("mark")).otherwise(F.col("source_delta_val")).alias(c) if c == "source_delta_val" else F.col(c) for c in current.columns]
    )
    stored = replace_table(spark, table, updated, ws.path("staging", "pipeline_config"))
    return stored.select("id", "source_delta_val")


def update_by_key(spark: SparkSession, tables_dir: str, dataset_id: int = 201, value: str = "2024-12-31") -> DataFrame:
    """The config with one dataset's stored mark changed."""
    config = read_table(spark, tables_dir, "pipeline_config")
    return _update_by_key(config, "id", dataset_id, "source_delta_val", value).select("id", "source_delta_val")
