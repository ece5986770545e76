"""Quality jobs over the landed actuals (``copa_landing``) and the rule table.

Each job takes a session and the folder holding the tables, reads what it
needs and returns a DataFrame; parameters default to the production rule set
and run identifiers used by the silver stage of the copa dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality as q
from ledgerline.operators.columns import add_fingerprint
from ledgerline.operators.dedup import dedup_business_rows, dedup_counts_by_run, redelivered_by_file
from ledgerline.sources.tables import LANDING_COLUMNS, read_table
from ledgerline.sources.workspace import Workspace


def _annotated(spark: SparkSession, tables_dir: str, dq_id: str) -> DataFrame:
    rules = q.load_rules(read_table(spark, tables_dir, "dq_rules"), dq_id)
    return q.annotate(read_table(spark, tables_dir, "copa_landing"), rules)


def dq_select_rules(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """The active, known rules of a rule set with their check labels, after
    checking that the set names one table and no rule id twice."""
    rules = read_table(spark, tables_dir, "dq_rules")
    q.load_rules(rules, dq_id)
    return q.select_rules(rules, dq_id).drop("table_name")


def dq_annotate(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """Every landed line with ``dq_details`` and ``dq_record_status``."""
    return _annotated(spark, tables_dir, dq_id)


def dq_valid_rows(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """Landed lines passing every active rule."""
    rules = q.load_rules(read_table(spark, tables_dir, "dq_rules"), dq_id)
    return q.passing_rows(read_table(spark, tables_dir, "copa_landing"), rules)


def dq_quarantine(
    spark: SparkSession,
    tables_dir: str,
    dq_id: str = "1",
    job_id: str = "job-7",
    run_id: str = "run-7",
    silver_table: str = "silver.copa_lines",
) -> DataFrame:
    """Failed lines with their reasons, appended to ``<silver>_invalid``; returns
    the quarantine table's content."""
    ws = Workspace(spark)
    bad = q.quarantine_rows(_annotated(spark, tables_dir, dq_id), job_id, run_id)
    name = ws.table(f"{silver_table}_invalid")
    bad.write.format("parquet").option("path", ws.table_path(f"{silver_table}_invalid")).mode("append").saveAsTable(name)
    return spark.table(name)


def _business(df: DataFrame) -> list[str]:
    hk = {c.lower() for c in LANDING_COLUMNS}
    return [c for c in df.columns if c.lower() not in hk and c not in q.ANNOTATION_COLUMNS]


def dq_summary(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """Total, failed and failure percentage of one validation: invalid lines
    counted with copies, valid lines counted once per business combination.

    One aggregation by business columns and status computes both figures.
    """
    rules = q.load_rules(read_table(spark, tables_dir, "dq_rules"), dq_id)
    lines = read_table(spark, tables_dir, "copa_landing")
    per = lines.groupBy(*_business(lines), q.failed_any(rules).alias("_bad")).agg(F.count(F.lit(1)).alias("_n"))
    agg = per.agg(
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).alias("_i"),
        F.count_if(~F.col("_bad")).alias("_v"),
    )
    return agg.select(*q.summary(F.col("_v"), F.col("_i")))


def dq_failures_by_check(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """Invalid lines per failed check label."""
    ann = _annotated(spark, tables_dir, dq_id)
    return q.failures_by_check(ann.filter(F.col("dq_record_status") == "invalid"))


def dq_rule_scorecard(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """Every active rule with the lines failing it, also rules that never fail."""
    rules = q.load_rules(read_table(spark, tables_dir, "dq_rules"), dq_id)
    return q.rule_scorecard(read_table(spark, tables_dir, "copa_landing"), rules)


def dq_trend_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate of each silver run from the quality summaries in the audit log."""
    audit = read_table(spark, tables_dir, "audit_log")
    silver = audit.filter((F.lower("layer") == "silver") & F.col("details").isNotNull())
    return silver.select("id", "source_table", "start_time", *q.summary_from_details(F.col("details")))


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with ``integration_key`` over their business columns."""
    return add_fingerprint(read_table(spark, tables_dir, "copa_landing"), LANDING_COLUMNS)


def dedup_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines without business duplicates; the survivor has the greatest
    landing columns."""
    return dedup_business_rows(read_table(spark, tables_dir, "copa_landing"), LANDING_COLUMNS)


def dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: input lines, distinct business lines and duplicates."""
    return dedup_counts_by_run(read_table(spark, tables_dir, "copa_landing"), LANDING_COLUMNS, "day")


def quarantine_by_day(spark: SparkSession, tables_dir: str, dq_id: str = "1") -> DataFrame:
    """Per landing day and check label: quarantined lines and their share of
    the day's lines, to see when a rule started failing."""
    return q.failures_by_day(_annotated(spark, tables_dir, dq_id))


def redelivered_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: its lines and those re-delivering a payload that an
    earlier file already carried."""
    return redelivered_by_file(read_table(spark, tables_dir, "copa_landing"), LANDING_COLUMNS)
