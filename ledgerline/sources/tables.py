"""Reading the layer and control tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = ("day", "hr", "pipeline_name", "source_file")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def config_row(config: DataFrame, dataset_id: int) -> Row:
    """The pipeline-config row of one dataset (control data, fetched to the driver)."""
    rows = config.filter(F.col("id") == F.lit(dataset_id)).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"pipeline config has {len(rows)} rows with id {dataset_id}")
    return rows[0]


def read_table_increment(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table read as a stream: each run (with its checkpoint) sees
    only the rows appended since the previous run."""
    return spark.readStream.table(table)


def write_landing(df: DataFrame, path: str, partition_column: str | None = None) -> None:
    """Append extracted rows to the landing area as Parquet, partitioned by the
    dataset's partition column when it has one."""
    writer = df.write.mode("append")
    if partition_column:
        writer = writer.partitionBy(partition_column)
    writer.parquet(path)
