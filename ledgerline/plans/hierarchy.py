"""Hierarchy jobs: node paths, rule-based labels, segment leaves and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import hierarchy as h
from ledgerline.operators.audit import audit_row, utc_now, write_audit
from ledgerline.operators.maintenance import load_through_template, replace_table
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import Workspace

SKIP_PREFIX = "ZZ9"
# Profit center of lines not assigned to any center; it is never a segment leaf.
UNASSIGNED = "#"


def hierarchy_path(spark: SparkSession, tables_dir: str, skip_prefix: str = SKIP_PREFIX) -> DataFrame:
    """Each profit-center leaf with the normalised node names on its path."""
    hier = read_table(spark, tables_dir, "center_hier")
    return hier.select("leaf_node", h.hierarchy_path(h.level_columns(hier), skip_prefix).alias("path"))


def classify_centers(hier: DataFrame, rules: DataFrame, skip_prefix: str = SKIP_PREFIX) -> DataFrame:
    return h.classify_hierarchy(hier, rules, "segment", "sub_segment", "segment", "sub_segment", skip_prefix)


def classify_center_hierarchy(spark: SparkSession, tables_dir: str, skip_prefix: str = SKIP_PREFIX) -> DataFrame:
    """Profit-center hierarchy labelled with segment and sub-segment."""
    return classify_centers(read_table(spark, tables_dir, "center_hier"), read_table(spark, tables_dir, "center_rules"), skip_prefix)


def classify_account_hierarchy(spark: SparkSession, tables_dir: str, skip_prefix: str = SKIP_PREFIX) -> DataFrame:
    """Account hierarchy labelled with account type and sub-type."""
    return h.classify_hierarchy(
        read_table(spark, tables_dir, "account_hier"),
        read_table(spark, tables_dir, "account_rules"),
        "acct_type",
        "acct_sub_type",
        "type",
        "sub_type",
        skip_prefix,
    )


def segment_leaf_keys(spark: SparkSession, tables_dir: str, segment: str = "retail", width: int = 8) -> DataFrame:
    """A segment's distinct leaves, zero-padded to ``width``."""
    return h.segment_leaves(classify_center_hierarchy(spark, tables_dir), segment, width)


def filter_by_segment(spark: SparkSession, tables_dir: str, segment: str = "Retail", width: int = 1) -> DataFrame:
    """Landed lines whose profit center is a leaf of the segment."""
    hier = read_table(spark, tables_dir, "center_hier")
    leaves = h.segment_leaves(classify_centers(hier, read_table(spark, tables_dir, "center_rules")), segment, width)
    lines = read_table(spark, tables_dir, "copa_landing")
    return h.filter_by_leaves(lines.filter(F.col("profit_center") != UNASSIGNED), "profit_center", leaves, bound_by=hier)


def hierarchy_leaf_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact profit center: lines, whether the hierarchy has it, its labels."""
    labelled = classify_center_hierarchy(spark, tables_dir)
    return h.leaf_coverage(read_table(spark, tables_dir, "copa_landing"), "profit_center", labelled, "segment", "sub_segment")


def load_hierarchy_table(spark: SparkSession, ws: Workspace, source: DataFrame, name: str) -> str:
    """Create a workspace table holding ``source``'s rows; returns its identifier."""
    table = ws.table(name)
    source.write.format("parquet").option("path", ws.table_path(name)).mode("overwrite").saveAsTable(table)
    return table


def relabel_table(spark: SparkSession, ws: Workspace, table: str, rules: DataFrame, skip_prefix: str = SKIP_PREFIX) -> DataFrame:
    """Replace a hierarchy table by its own labelled version, staged first."""
    labelled = classify_centers(spark.table(table), rules, skip_prefix)
    return replace_table(spark, table, labelled, ws.path("staging", table.replace("`", "").replace(".", "__")))


def truncate_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hierarchy table replaced by the labelled result computed from itself."""
    ws = Workspace(spark)
    table = load_hierarchy_table(spark, ws, read_table(spark, tables_dir, "center_hier"), "silver.center_hier")
    return relabel_table(spark, ws, table, read_table(spark, tables_dir, "center_rules"))


# Configured load of the labelled hierarchy: the staged result is the view
# hierarchy_lineage_view and $$table_identifier names the hierarchy table.
HIERARCHY_LOAD_SCRIPT = "INSERT OVERWRITE TABLE $$table_identifier SELECT * FROM hierarchy_lineage_view"


def hierarchy_lineage_load(
    spark: SparkSession,
    tables_dir: str,
    job_id: str = "job-h",
    run_id: str = "run-h",
    dataset_id: int = 601,
    script: str = HIERARCHY_LOAD_SCRIPT,
) -> DataFrame:
    """Label the profit-center hierarchy, reload its table through the
    configured load script, and audit the load."""
    ws = Workspace(spark)
    start = utc_now()
    table = load_hierarchy_table(spark, ws, read_table(spark, tables_dir, "center_hier"), "silver.center_hier")
    labelled = classify_centers(spark.table(table), read_table(spark, tables_dir, "center_rules"))
    options = {"table_identifier": table, "catalog_name": ws.database, "job_id": job_id, "run_id": run_id}
    load_through_template(spark, labelled, ws.path("staging", "center_hier"), "hierarchy_lineage_view", script, options)
    spark.catalog.refreshTable(table)
    loaded = spark.table(table)
    n = loaded.count()
    audit = audit_row(
        spark,
        control_table_id=dataset_id,
        layer="silver",
        source_table="silver.center_hier",
        target_table="silver.center_hier",
        status="SUCCEEDED",
        source_count=n,
        target_count=n,
        start=start,
        job_id=job_id,
        run_id=run_id,
    )
    write_audit(audit, ws.path("audit"))
    return loaded
