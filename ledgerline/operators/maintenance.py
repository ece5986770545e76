"""Keyed table maintenance: upsert and staged replacement.

Parquet tables have no MERGE, so an upsert is an anti join plus a union, and a
replacement stages the new content before overwriting the target; a table is
never overwritten while a plan is still reading it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.scripts import run_sql_template


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the source, plus every source row.

    Re-applying the same source gives the same result. Both sides are expected
    to be unique on the key and free of NULL key parts (a NULL key never
    matches). The anti join is an equi-join on the key columns, so sides that
    are already partitioned by the key are not shuffled again.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def replace_table(spark: SparkSession, table: str, result: DataFrame, staging_path: str) -> DataFrame:
    """Replace ``table``'s content with ``result``, which may read ``table``.

    The result is first written to ``staging_path``; the target is then
    overwritten from the staged files, which no longer depend on the target.
    Returns the target read back. Not atomic: assumes a single writer.
    """
    result.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    staged.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def load_through_template(
    spark: SparkSession,
    result: DataFrame,
    staging_path: str,
    view: str,
    script: str,
    options: dict,
) -> DataFrame:
    """Stage ``result``, expose the staged rows as ``view`` and run a configured
    SQL script (``$$name`` placeholders from ``options``) that loads them; returns
    the script's last result. The staged files do not depend on the target, so
    the script may overwrite a table the result was computed from."""
    result.write.mode("overwrite").parquet(staging_path)
    spark.read.parquet(staging_path).createOrReplaceTempView(view)
    return run_sql_template(spark, script, options)


def table_schema_rows(spark: SparkSession, table: str) -> DataFrame:
    """A table's schema as rows: ``ordinal`` (1-based), ``column_name``, ``data_type``."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")
