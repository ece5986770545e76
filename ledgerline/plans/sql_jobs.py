"""Templated SQL jobs: scripts with ``$$name`` placeholders and bound values.

A script's statements run in order through Spark's own SQL scripting
(``BEGIN ... END``), so Spark splits the statements (a ``;`` inside a literal
is not a separator), the first failing statement stops the script, and the
last statement's result is returned. Data values are bound parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.templates import fill_placeholders
from ledgerline.operators.audit import audit_row, utc_now, write_audit
from ledgerline.operators.maintenance import table_schema_rows
from ledgerline.operators.scripts import run_sql_template
from ledgerline.sources.tables import LANDING_COLUMNS, read_table
from ledgerline.sources.workspace import Workspace


USD_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW $$target_table_name AS SELECT * FROM $$source_table_name WHERE currency = :ccy; "
    "SELECT company_code, count(*) AS row_count, sum(net_sales) AS net_sales FROM $$target_table_name GROUP BY company_code"
)


def usd_lines_by_company(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Lines in one currency per company code, through a templated script."""
    read_table(spark, tables_dir, "copa_landing").createOrReplaceTempView("copa_landing")
    return run_sql_template(spark, USD_SCRIPT, {"source_table_name": "copa_landing", "target_table_name": "usd_lines"}, {"ccy": currency})


FY_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW $$target_table_name AS SELECT * FROM $$source_table_name WHERE fisc_yr = $$fiscal_year; "
    "SELECT fisc_yr, company_code, count(*) AS row_count FROM $$target_table_name GROUP BY fisc_yr, company_code"
)


def standalone_sql_job(
    spark: SparkSession,
    tables_dir: str,
    script: str = FY_SCRIPT,
    options: dict | None = None,
    dataset_id: int = 201,
    job_id: str = "job-s",
    run_id: str = "run-s",
) -> DataFrame:
    """Run a templated script against the landed lines and audit the run."""
    ws = Workspace(spark)
    opts = {
        "source_table_name": "copa_landing",
        "target_table_name": "fy_slice",
        "fiscal_year": 2024,
        "catalog_name": ws.database,
        "job_id": job_id,
        "run_id": run_id,
        **(options or {}),
    }
    start = utc_now()
    source = read_table(spark, tables_dir, "copa_landing")
    source.createOrReplaceTempView("copa_landing")
    try:
        result = run_sql_template(spark, script, opts)
        n_source, n_result = source.count(), result.count()
    except Exception as exc:
        write_audit(
            audit_row(spark, control_table_id=dataset_id, layer="sql", source_table=opts["source_table_name"], target_table=opts["target_table_name"],
                      status="FAILED", source_count=None, target_count=None, start=start, error=str(exc), job_id=job_id, run_id=run_id),
            ws.path("audit"),
        )
        raise
    write_audit(
        audit_row(spark, control_table_id=dataset_id, layer="sql", source_table=opts["source_table_name"], target_table=opts["target_table_name"],
                  status="SUCCEEDED", source_count=n_source, target_count=n_result, start=start, job_id=job_id, run_id=run_id),
        ws.path("audit"),
    )
    return result


DDL_TEMPLATE = "CREATE TABLE IF NOT EXISTS $$table ($$columns) USING parquet LOCATION '$$location'"


def create_table(spark: SparkSession, identifier: str, location: str, ddl: str | None, options: dict | None = None) -> bool:
    """Create a layer table from a templated DDL. An empty DDL creates nothing.

    Identifiers of one to three parts are accepted; a missing database is
    created. Returns whether a statement ran.
    """
    if not ddl or not ddl.strip():
        return False
    parts = [p.strip("`") for p in identifier.split(".")]
    if len(parts) == 3:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{parts[0]}`.`{parts[1]}`")
    elif len(parts) == 2:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{parts[0]}`")
    spark.sql(fill_placeholders(ddl, {**(options or {}), "table": ".".join(f"`{p}`" for p in parts), "location": location}))
    return True


def silver_ddl_columns(landing: DataFrame) -> str:
    """Column list of the silver copa table: business columns with their types,
    then the fingerprint and provenance columns."""
    hk = {c.lower() for c in LANDING_COLUMNS}
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in landing.schema.fields if f.name.lower() not in hk]
    cols += [f"`{c}` string" for c in ("integration_key", "job_id", "run_id", "extract_run_id")]
    return ", ".join(cols)


def create_silver_table(spark: SparkSession, tables_dir: str, name: str = "silver.copa_lines") -> DataFrame:
    """Create the silver copa table from the DDL template and return its schema."""
    ws = Workspace(spark)
    table = f"{ws.database}.{name.replace('.', '__')}"
    columns = silver_ddl_columns(read_table(spark, tables_dir, "copa_landing"))
    create_table(spark, table, ws.table_path(name), DDL_TEMPLATE, {"columns": columns})
    create_table(spark, table, ws.table_path(name), DDL_TEMPLATE, {"columns": columns})
    return table_schema_rows(spark, table)
