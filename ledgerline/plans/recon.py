"""Reconciliation and audit-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reconcile as r
from ledgerline.operators.columns import active_datasets as _active
from ledgerline.operators.dedup import dedup_business_rows
from ledgerline.operators.modeling import DOC_KEY, REPORTING_COLUMNS, combine_feeds, current_state, reporting_aggregate
from ledgerline.sources.tables import LANDING_COLUMNS, read_table
from ledgerline.sources.workspace import Workspace

PROCESS = "FIN_ACTUALS_DELTA"
BEX_PROCESS = "FIN_ACTUALS_BEX"
AS_OF = "2025-01-01 00:00:00"


def active_datasets(spark: SparkSession, tables_dir: str, process: str = "FIN_MASTER_DATA") -> DataFrame:
    """A process's active datasets and their layer table names."""
    return _active(read_table(spark, tables_dir, "pipeline_config"), process)


def latest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest finished audit row per source table, process and layer."""
    cols = ["id", "source_table", "process_name", "layer", "start_time", "execution_status", "source_table_count", "target_table_count"]
    return r.latest_audit(read_table(spark, tables_dir, "audit_log"), columns=cols)


def layer_counts(spark: SparkSession, tables_dir: str, process: str = PROCESS) -> DataFrame:
    """Per active dataset: the latest audited counts of each layer."""
    return r.layer_counts(read_table(spark, tables_dir, "pipeline_config"), read_table(spark, tables_dir, "audit_log"), process)


def recon_verdict(spark: SparkSession, tables_dir: str, process: str = PROCESS) -> DataFrame:
    """Per dataset: check messages and the overall verdict."""
    return r.recon_verdict(layer_counts(spark, tables_dir, process))


def recon_summary(spark: SparkSession, tables_dir: str, process: str = PROCESS, as_of: str = AS_OF) -> DataFrame:
    """Nested reconciliation summary per dataset: layer identifiers and counts,
    and the check messages."""
    return r.recon_summary(read_table(spark, tables_dir, "pipeline_config"), read_table(spark, tables_dir, "audit_log"), process, as_of)


def recon_report(spark: SparkSession, tables_dir: str, process: str = PROCESS, as_of: str = AS_OF) -> DataFrame:
    """The nested reconciliation summary flattened to one row per dataset."""
    return r.recon_report(recon_summary(spark, tables_dir, process, as_of))


def reconciliation_rows(spark: SparkSession, tables_dir: str, process: str = PROCESS, as_of: str = AS_OF) -> DataFrame:
    """Per active dataset: layer counts, the audit-missing flag and the status."""
    counts = layer_counts(spark, tables_dir, process)
    return counts.select(
        "dataset", F.lit(as_of).alias("date_time"), "source_count", "landing_count", "bronze_count", "silver_count", "audit_missing", r.recon_status(counts).alias("status")
    )


def layer_reconciliation(spark: SparkSession, tables_dir: str, process: str = PROCESS, as_of: str = AS_OF) -> DataFrame:
    """Verdict per active dataset, appended to a reconciliation history table."""
    ws = Workspace(spark)
    rows = reconciliation_rows(spark, tables_dir, process, as_of)
    rows.write.mode("append").parquet(ws.path("recon_history"))
    return spark.read.parquet(ws.path("recon_history"))


def reconcile_through_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per active actuals dataset over all layers, source to gold,
    appended to the reconciliation history."""
    ws = Workspace(spark)
    raw, bex = read_table(spark, tables_dir, "copa_landing"), read_table(spark, tables_dir, "bex_feed")
    fact = combine_feeds(raw, bex)
    keys = r.gold_key_counts({PROCESS: (raw, "src_load_dt_raw"), BEX_PROCESS: (bex, "src_load_dt_bex")}, fact, DOC_KEY)
    rows = r.reconcile_through_gold(read_table(spark, tables_dir, "pipeline_config"), read_table(spark, tables_dir, "audit_log"), keys, (PROCESS, BEX_PROCESS))
    rows.write.mode("append").parquet(ws.path("recon_history"))
    return spark.read.parquet(ws.path("recon_history"))


def trace_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each load run came, and where its rows first went missing."""
    return r.trace_load_runs(read_table(spark, tables_dir, "audit_log"))


def recon_history(spark: SparkSession, tables_dir: str, process: str = PROCESS) -> DataFrame:
    """Two reconciliation runs appended to one history table whose schema grows
    (the second adds ``note``), read back with schemas merged."""
    ws = Workspace(spark)
    path = ws.path("recon_history")
    reconciliation_rows(spark, tables_dir, process, "2025-01-01 00:00:00").write.mode("append").parquet(path)
    reconciliation_rows(spark, tables_dir, process, "2025-02-01 00:00:00").withColumn("note", F.lit("rerun")).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select("dataset", "date_time", "status", "note")


def recon_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer keys of silver against gold rows not flagged 'NA'."""
    cv = read_table(spark, tables_dir, "customer_versions")
    return r.recon_dimension_keys(cv, cv, ["cust_id", "obj_vrs", "expiration_date"], "CUSTOMER")


def recon_fact_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bex keys against fact rows carrying a bex load date."""
    bex = read_table(spark, tables_dir, "bex_feed")
    fact = combine_feeds(read_table(spark, tables_dir, "copa_landing"), bex)
    return r.recon_fact_feed(bex, fact, ["doc_num", "item_num", "fiscal_yr_period"], "src_load_dt_bex", "SRC_BEX_DATA")


def recon_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines against their de-duplicated version."""
    lines = read_table(spark, tables_dir, "copa_landing")
    return r.recon_row_count(lines, dedup_business_rows(lines, LANDING_COLUMNS), "COPA_LINES")


def recon_measure_sum(spark: SparkSession, tables_dir: str, years=(2022, 2023, 2024)) -> DataFrame:
    """Measure totals of the current-state fact against the reporting aggregate."""
    state = current_state(read_table(spark, tables_dir, "copa_landing"), columns=REPORTING_COLUMNS)
    agg = reporting_aggregate(state)
    return r.recon_measure_sum(state, agg, {"GROSS_PROFIT": "gross_profit", "NET_SALES": "net_sales"}, list(years))


QUERY_PAIRS = [
    (
        "SELECT count(*) AS count, 'LANDING' AS col FROM copa_landing",
        "SELECT count(DISTINCT doc_num) AS count, 'DOCS' AS col FROM copa_landing",
    ),
    (
        "SELECT count(*) AS count, 'CHANGES' AS col FROM fact_changes",
        "SELECT count(*) AS count, 'POSTIMAGES' AS col FROM fact_changes WHERE _change_type = 'update_postimage'",
    ),
]


def recon_query_pair(spark: SparkSession, tables_dir: str, pairs=QUERY_PAIRS) -> DataFrame:
    """Configured count-query pairs side by side."""
    read_table(spark, tables_dir, "copa_landing").createOrReplaceTempView("copa_landing")
    read_table(spark, tables_dir, "fact_changes").createOrReplaceTempView("fact_changes")
    return r.recon_query_pairs(spark, pairs)


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, rows written and copy time of succeeded stage runs."""
    return r.stage_durations(read_table(spark, tables_dir, "audit_log"))


def failed_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where stage runs fail, how often, and the last error."""
    return r.failed_runs_report(read_table(spark, tables_dir, "audit_log"))


def silver_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active dataset: latest successful landing and silver runs and the lag."""
    return r.silver_freshness(read_table(spark, tables_dir, "pipeline_config"), read_table(spark, tables_dir, "audit_log"))
