"""Jobs that keep stored tables current: totals from the change feed, facts with
their dimension members, and corrected rows out of quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality as q
from ledgerline.operators.release import Quarantine
from ledgerline.sources.files import table_stream
from ledgerline.sources.tables import LANDING_COLUMNS, read_table
from ledgerline.sources.workspace import Workspace
from ledgerline.streaming.runner import BatchTable, drain, run_template_on_batch
from ledgerline.streaming.totals import maintain_totals

LINE = ("doc_num", "item_num", "fiscal_yr_period")


def maintain_gold_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals per fiscal period and profit center, kept up to date from the silver change feed."""
    ws = Workspace(spark)
    changes = table_stream(spark, tables_dir, "fact_changes")
    totals, _ = maintain_totals(changes, ws.table("gold.totals"), ws.path("checkpoints", "totals"), LINE, ("fiscal_yr_period", "profit_center"), ("net_sales", "gross_profit"))
    return totals.read()


NEW_MEMBERS_SCRIPT = """
INSERT INTO $$dimension_table_name
SELECT DISTINCT coalesce(f.customer_id, '#'), true FROM $$silver_temp_table_name f
LEFT ANTI JOIN $$existing_dimension_table_name d ON d.cust_id = coalesce(f.customer_id, '#');
INSERT INTO $$target_table_name
SELECT doc_num, item_num, fiscal_yr_period, coalesce(customer_id, '#'), net_sales, gross_profit FROM $$silver_temp_table_name
"""


def load_facts(spark: SparkSession, facts: DataFrame, fact: BatchTable, dimension: BatchTable, checkpoint: str, script: str = NEW_MEMBERS_SCRIPT) -> None:
    """Run a script that fills the dimension and then the fact table on every batch of a stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_template_on_batch(batch, batch_id, script, {}, fact, "silver_temp_table_name", more={"dimension_table_name": dimension})

    drain(facts.writeStream.foreachBatch(handle), checkpoint, spark)


def load_facts_with_new_members(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Customers with their fact rows, after a load that first adds a placeholder for each unknown customer."""
    ws = Workspace(spark)
    members = read_table(spark, tables_dir, "customer_versions").select("cust_id").distinct().withColumn("placeholder", F.lit(False))
    dimension = BatchTable(spark, ws.table("gold.customer"), members)
    dimension.write(members, -1)
    lines = read_table(spark, tables_dir, "copa_landing").select(*LINE, "customer_id", "net_sales", "gross_profit")
    fact = BatchTable(spark, ws.table("gold.actuals"), lines)
    load_facts(spark, table_stream(spark, tables_dir, "copa_landing", max_files_per_trigger), fact, dimension, ws.path("checkpoints", "actuals"))
    counts = fact.read().groupBy(F.col("customer_id").alias("cust_id")).agg(F.count(F.lit(1)).alias("fact_rows"))
    return dimension.read().join(counts, "cust_id", "left").na.fill(0, ["fact_rows"])


def tidy_currency(rows: DataFrame) -> DataFrame:
    """Currencies in upper case, without blanks around them."""
    return rows.withColumn("currency", F.upper(F.trim("currency")))


def release_quarantine(spark: SparkSession, tables_dir: str, dq_id: str = "1", dataset_id: int = 201) -> DataFrame:
    """Silver rows gained by tidying the currency of quarantined rows and checking them again."""
    ws = Workspace(spark)
    rules = q.load_rules(read_table(spark, tables_dir, "dq_rules"), dq_id)
    lines = read_table(spark, tables_dir, "copa_landing")
    business = [c for c in lines.columns if c not in LANDING_COLUMNS]
    silver = BatchTable(spark, ws.table("silver.copa"), lines.select(*business, F.lit(0).cast("long").alias("released_rows")))
    quarantine = Quarantine(spark, silver, BatchTable(spark, ws.table("silver.copa_invalid"), lines), ws.path("audit"), dataset_id)
    quarantine.load(lines, rules, business)
    return silver.rows_of_batches([quarantine.release(tidy_currency, rules, business)])
