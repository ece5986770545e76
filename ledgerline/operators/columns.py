"""Projections, provenance stamps and column-role helpers.

These are narrow (per-row) transformations: they never shuffle and they work
on batch and streaming DataFrames alike.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import fingerprint

# Technical columns each route does not carry forward.
ROUTE_DROPS = {
    "bronze": ("day", "hr", "pipeline_name"),
    "valid": ("dq_details", "dq_record_status", "record_load_time"),
    "invalid": ("record_load_time", "date_part", "hour_part"),
}


def parse_column_list(text: str | None) -> list[str]:
    """Split a comma-separated housekeeping list, ignoring blanks around names."""
    if not text:
        return []
    return [p.strip() for p in text.split(",") if p.strip()]


def business_column_names(df: DataFrame, housekeeping: Iterable[str]) -> list[str]:
    """Columns not listed as housekeeping, in schema order; names match
    case-insensitively, as Spark resolves them."""
    hk = {h.lower() for h in housekeeping}
    return [c for c in df.columns if c.lower() not in hk]


def business_columns(df: DataFrame, housekeeping: Iterable[str] | str) -> DataFrame:
    """Keep only the business columns."""
    if isinstance(housekeeping, str):
        housekeeping = parse_column_list(housekeeping)
    return df.select(*[F.col(f"`{c}`") for c in business_column_names(df, housekeeping)])


def drop_technical_columns(df: DataFrame, route: str) -> DataFrame:
    """Drop the columns a route does not carry forward; absent names are ignored."""
    return df.drop(*ROUTE_DROPS[route])


def stamp_provenance(df: DataFrame, job_id: str, run_id: str, with_file_name: bool = False) -> DataFrame:
    """Add ``job_id`` and ``run_id``; at landing also ``input_file_name``, the
    path of the file each row was read from (file sources only)."""
    cols: dict[str, Column] = {"job_id": F.lit(job_id), "run_id": F.lit(run_id)}
    if with_file_name:
        cols["input_file_name"] = F.col("_metadata.file_path")
    return df.withColumns(cols)


def stamp_business_context(df: DataFrame, business_unit, segment_name, source_system_name) -> DataFrame:
    """Add the dataset's business unit, segment and source system as constants."""
    return df.withColumns(
        {
            "business_unit": F.lit(business_unit).cast("string"),
            "segment_name": F.lit(segment_name).cast("string"),
            "source_system_name": F.lit(source_system_name).cast("string"),
        }
    )


def add_fingerprint(df: DataFrame, exclude: Iterable[str], unambiguous: bool = False) -> DataFrame:
    """Add ``integration_key``, the MD5 of the business columns (all but
    ``exclude``) in schema order."""
    return df.withColumn("integration_key", fingerprint(business_column_names(df, exclude), unambiguous))


def rows_of_run(df: DataFrame, run_id: str, column: str = "extract_run_id") -> DataFrame:
    """Rows a given run wrote; the filter is pushed down to the scan."""
    return df.filter(F.col(column) == F.lit(run_id))


def run_row_count(df: DataFrame, run_id: str, column: str = "extract_run_id") -> DataFrame:
    """One row, ``row_count``: rows a given run wrote (0 when none)."""
    return rows_of_run(df, run_id, column).agg(F.count(F.lit(1)).alias("row_count"))


def active_datasets(config: DataFrame, process: str) -> DataFrame:
    """A process's active datasets with the table names reconciliation needs."""
    return config.filter((F.col("process_name") == process) & (F.col("interface_active") == "Y")).select(
        "id",
        "landing_target_file_nm",
        "source_table_name",
        "bronze_table_name",
        "silver_table_name",
        "landing_target_full_path",
        "gold_table_name",
        "is_gold_enable",
    )


def persona_view(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Publish a column subset as a named temporary view and return the view."""
    df.select(*[F.col(f"`{c}`") for c in columns]).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def incremental_filter(df: DataFrame, column: str, mark, business_filter: str | None = None) -> DataFrame:
    """Rows at or past the stored mark (inclusive, since marks are cut to a day)
    that also pass the dataset's SQL business filter. A NULL mark keeps all rows;
    a filter that is NULL for a row drops it."""
    out = df
    if mark is not None:
        out = out.filter(F.col(column) >= F.lit(mark).cast(df.schema[column].dataType))
    if business_filter:
        out = out.filter(F.expr(business_filter))
    return out


def parse_column_map(text: str | None) -> dict[str, str]:
    """The dataset's column map: a JSON object from source to target name."""
    if not text:
        return {}
    mapping = json.loads(text)
    if not isinstance(mapping, dict):
        raise ValueError("column map must be a JSON object")
    return {str(k): str(v) for k, v in mapping.items()}


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to target names; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def update_by_key(df: DataFrame, key: str, key_value, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows whose ``key`` equals ``key_value``;
    nothing else changes, and a missing key changes nothing."""
    dtype = df.schema[column].dataType
    return df.withColumn(
        column, F.when(F.col(key) == F.lit(key_value), F.lit(value).cast(dtype)).otherwise(F.col(column))
    )
