"""Sources and table maintenance on small folders the tests build."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.operators.maintenance import replace_table, upsert
from ledgerline.plans.sql_jobs import DDL_TEMPLATE, create_table
from ledgerline.sources.workspace import Workspace


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_create_table_names_and_rerun(spark):
    ws = Workspace(spark)
    for name in (f"{ws.database}.one_part_db_t", f"spark_catalog.{ws.database}.three_part_t"):
        assert create_table(spark, name, ws.path("t", name.replace(".", "_")), DDL_TEMPLATE, {"columns": "a int, b string"})
        assert create_table(spark, name, ws.path("t", name.replace(".", "_")), DDL_TEMPLATE, {"columns": "a int, b string"})
        assert spark.table(name).columns == ["a", "b"]
    assert create_table(spark, "ignored", ws.path("x"), "", {}) is False


def test_replace_table_reads_itself(spark):
    ws = Workspace(spark)
    table = ws.table("control.cfg")
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.format("parquet").option("path", ws.table_path("control.cfg")).saveAsTable(table)
    incoming = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    for i in range(2):
        replace_table(spark, table, upsert(spark.table(table), incoming, ["id"]), ws.path("staging", str(i)))
    assert sorted((r.id, r.v) for r in spark.table(table).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert spark.table(table).filter(F.col("id") == 2).count() == 1


def test_landing_write_is_partitioned(spark):
    from ledgerline.sources.tables import write_landing

    ws = Workspace(spark)
    df = spark.createDataFrame([(2023, "a"), (2024, "b"), (2024, "c")], "fisc_yr int, v string")
    write_landing(df, ws.path("landing"), "fisc_yr")
    back = spark.read.parquet(ws.path("landing"))
    assert all("fisc_yr=" in f for f in back.inputFiles())
    assert sorted((r.fisc_yr, r.v) for r in back.collect()) == [(2023, "a"), (2024, "b"), (2024, "c")]
