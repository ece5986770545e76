"""Gold modeling jobs over both actuals feeds and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import modeling as m
from ledgerline.operators import reconcile as r
from ledgerline.operators.maintenance import upsert as _upsert
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import Workspace

TRACKED = ["cust_name", "cust_sgmt_id", "cust_chain_id", "parnt_id", "country"]
FACT_COLUMNS = [
    "doc_num", "item_num", "fiscal_yr_period", "net_sales_raw", "gross_profit_raw", "src_load_dt_raw",
    "net_sales_bex", "gross_profit_bex", "src_load_dt_bex",
]


def combine_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per document key with both feeds' amounts and load dates."""
    fact = m.combine_feeds(read_table(spark, tables_dir, "copa_landing"), read_table(spark, tables_dir, "bex_feed"))
    return fact.select(*FACT_COLUMNS)


def gold_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold actuals fact: combined feeds plus each customer's current version."""
    fact = m.combine_feeds(read_table(spark, tables_dir, "copa_landing"), read_table(spark, tables_dir, "bex_feed"))
    tagged = m.tag_current_version(fact, read_table(spark, tables_dir, "customer_versions"), "_customer_id")
    return tagged.select(*FACT_COLUMNS, F.col("_customer_id").alias("customer_id"), "cust_current_vrs")


def gold_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gold fact, reconcile it with the bex feed, return the table."""
    ws = Workspace(spark)
    table = ws.table("gold.actuals_combined")
    gold_fact(spark, tables_dir).write.format("parquet").option("path", ws.table_path("gold.actuals_combined")).saveAsTable(table)
    written = spark.table(table)
    check = r.recon_fact_feed(read_table(spark, tables_dir, "bex_feed"), written, ["doc_num", "item_num", "fiscal_yr_period"], "src_load_dt_bex", "SRC_BEX_DATA")
    check.write.mode("append").parquet(ws.path("recon_checks"))
    return written


def lookup_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line with the customer version valid at its posting date."""
    lines = read_table(spark, tables_dir, "copa_landing").select("doc_num", "item_num", "fiscal_yr_period", "customer_id", "posting_date")
    return m.lookup_surrogate_keys(lines, read_table(spark, tables_dir, "customer_versions"))


def unmatched_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact customer ids missing from the customer dimension."""
    return m.unmatched_dimension_keys(read_table(spark, tables_dir, "copa_landing"), read_table(spark, tables_dir, "customer_versions"))


def reporting_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state measures per fiscal year, company code and profit center."""
    state = m.current_state(read_table(spark, tables_dir, "copa_landing"), columns=m.REPORTING_COLUMNS)
    return m.reporting_aggregate(state)


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension history without redundant versions."""
    cv = read_table(spark, tables_dir, "customer_versions").filter(~F.col("curr_flg").eqNullSafe(F.lit("NA")))
    return m.scd2_merge(cv, "cust_id", "obj_vrs", TRACKED)


def dimension_validity_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of one customer whose validity intervals overlap."""
    return m.validity_overlaps(read_table(spark, tables_dir, "customer_versions"))


def late_rows_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fiscal period, lines landed after the period's month ended."""
    return m.late_rows_by_period(read_table(spark, tables_dir, "copa_landing"))


def approx_document_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct document keys per actuals feed."""
    a = m.approx_distinct_keys(read_table(spark, tables_dir, "copa_landing")).select(F.lit("copa_landing").alias("table_name"), "approx_keys")
    b = m.approx_distinct_keys(read_table(spark, tables_dir, "bex_feed")).select(F.lit("bex_feed").alias("table_name"), "approx_keys")
    return a.unionByName(b)


UPSERT_VALUES = ["net_sales", "gross_profit", "changed_on", "source_file"]


def upsert_lines(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert landed lines by document key, each side first reduced to its
    latest line per key."""
    keys = list(m.DOC_KEY)
    t = m.latest_per_key(target, keys, m.CURRENT_LINE_ORDER, UPSERT_VALUES)
    s = m.latest_per_key(source, keys, m.CURRENT_LINE_ORDER, UPSERT_VALUES)
    return _upsert(t, s, keys)


def upsert(spark: SparkSession, tables_dir: str, split_day: str = "2024-01-01") -> DataFrame:
    """Lines landed before ``split_day`` upserted with those landed from it on."""
    lines = read_table(spark, tables_dir, "copa_landing")
    return upsert_lines(lines.filter(F.col("day") < split_day), lines.filter(F.col("day") >= split_day))


def feed_amount_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document keys in both feeds whose amounts disagree, with the gaps."""
    fact = m.combine_feeds(read_table(spark, tables_dir, "copa_landing"), read_table(spark, tables_dir, "bex_feed"))
    return m.feed_amount_gaps(fact)
