"""Reconciliation verdicts, audit picks and SQL templates on small rows."""

import pytest
from ledgerline.operators import reconcile as r

CFG = "id int, process_name string, interface_active string, landing_target_file_nm string, source_table_name string, bronze_table_name string"
AUDIT = "id bigint, process_name string, layer string, source_table string, start_time string, execution_status string, source_table_count string, target_table_count string"


def audit_rows(name, counts, status="SUCCEEDED", t="2024-01-01 00:00:00", base=0):
    src, land, bronze, silver = counts
    rows = [
        (base + 1, "P", "landing", f"src.{name}", t, status, src, land),
        (base + 2, "P", "bronze", f"src.{name}", t, status, land, bronze),
        (base + 3, "P", "silver", f"bronze.{name}", t, status, bronze, silver),
    ]
    return rows


def verdicts(spark, audit):
    cfg = spark.createDataFrame(
        [(i, "P", "Y", n, f"src.{n}", f"bronze.{n}") for i, n in enumerate(["ok", "bad", "none", "inc", "newer"])], CFG
    )
    counts = r.layer_counts(cfg, spark.createDataFrame(audit, AUDIT), "P")
    out = counts.select("dataset", "audit_missing", r.recon_status(counts).alias("status"))
    return {row.dataset: (row.status, row.audit_missing) for row in out.collect()}


def test_reconciliation_cases(spark):
    audit = (
        audit_rows("ok", ("7", "7", " 7", "7"), base=0)
        + audit_rows("bad", ("7", "7", "7", "3"), base=10)
        + audit_rows("inc", ("7", "7", "7", None), base=30)
        + audit_rows("newer", ("7", "7", "7", "7"), base=40)
        + [(50, "P", "silver", "bronze.newer", "2024-02-01 00:00:00", "Started", None, None)]
    )
    got = verdicts(spark, audit)
    assert got["ok"] == ("success", False)
    assert got["bad"] == ("failed", False)
    assert got["none"] == ("success", True)
    assert got["inc"] == ("incomplete", False)
    assert got["newer"] == ("success", False)


def test_latest_audit_ties_by_id(spark):
    rows = [(1, "P", "bronze", "t", "2024-01-01 00:00:00", "FAILED", "1", "0"), (2, "P", "bronze", "t", "2024-01-01 00:00:00", "SUCCEEDED", "1", "1")]
    assert r.latest_audit(spark.createDataFrame(rows, AUDIT)).first().id == 2
