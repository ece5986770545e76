"""High-water marks for the next incremental extract.

Each mark is a single global aggregate: Spark computes it with a partial
aggregate per task and one tiny final merge, so no rows are shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_END = _dt.date(9999, 12, 31)


def watermark_max(df: DataFrame, column: str) -> DataFrame:
    """``max_value``: the largest non-NULL value of a column."""
    return df.agg(F.max(column).alias("max_value"))


def watermark_load_date(df: DataFrame, column: str) -> DataFrame:
    """``max_load_date``: the latest non-NULL date as ``yyyy-MM-dd`` text."""
    return df.agg(F.date_format(F.max(column), "yyyy-MM-dd").alias("max_load_date"))


def watermark_validity(df: DataFrame, start: str = "effective_date", end: str = "expiration_date") -> DataFrame:
    """Latest validity start and latest validity end other than 9999-12-31."""
    return df.agg(
        F.max(start).alias(f"max_{start}"),
        F.max(F.when(F.col(end) != F.lit(OPEN_END), F.col(end))).alias(f"max_{end}"),
    )


def mark_text(c: Column, dtype: T.DataType) -> Column:
    """Format a maximum as an extract mark: the calendar day of a timestamp or
    date as ``yyyy-MM-dd``, an integer in decimal digits."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.IntegralType):
        return c.cast("string")
    raise TypeError(f"no extract mark format for type {dtype.simpleString()}")


def watermark_typed(df: DataFrame, table_name: str, column: str, column_map: dict[str, str] | None = None) -> DataFrame:
    """``table_name, column_name, mark``: map the source column name through the
    dataset's column map, take its maximum and format it by type."""
    mapped = (column_map or {}).get(column, column)
    dtype = df.schema[mapped].dataType
    return df.agg(mark_text(F.max(mapped), dtype).alias("mark")).select(
        F.lit(table_name).alias("table_name"), F.lit(mapped).alias("column_name"), "mark"
    )


def fiscal_period(year: Column, period: Column) -> Column:
    """Fiscal period as the integer ``YYYYPP``, so periods compare as numbers."""
    return year.cast("int") * 100 + period.cast("int")


def previous_period(p: Column) -> Column:
    """The period before ``YYYYPP``; period 1 steps back to period 12."""
    return F.when(p % 100 == 1, (F.floor(p / 100).cast("int") - 1) * 100 + 12).otherwise(p - 1)


def latest_fiscal_period(df: DataFrame, year: str, period: str, mark_column: str) -> DataFrame:
    """``latest_period``: the largest ``YYYYPP`` among rows where year, period
    and the watermark column are all present."""
    present = F.col(year).isNotNull() & F.col(period).isNotNull() & F.col(mark_column).isNotNull()
    return df.agg(F.max(F.when(present, fiscal_period(F.col(year), F.col(period)))).cast("int").alias("latest_period"))


def watermark_fiscal_lookback(df: DataFrame, year: str, period: str, mark_column: str, stored_period) -> DataFrame:
    """``stored_period, latest_period, mark`` in one aggregation.

    When a period newer than the stored one ``S`` exists, the mark rewinds to
    the latest change within the period before ``S`` (NULL when that period has
    no rows, meaning no lower bound). Otherwise it is the latest change overall.
    The mark is the calendar day.
    """
    stored = F.lit(None if stored_period is None else int(stored_period)).cast("int")
    present = F.col(year).isNotNull() & F.col(period).isNotNull() & F.col(mark_column).isNotNull()
    p = fiscal_period(F.col(year), F.col(period))
    agg = df.agg(
        F.max(F.when(present, p)).cast("int").alias("latest_period"),
        F.max(mark_column).alias("_overall"),
        F.max(F.when(p == previous_period(stored), F.col(mark_column))).alias("_lookback"),
    )
    mark = F.when(stored.isNotNull() & (stored < F.col("latest_period")), F.col("_lookback")).otherwise(F.col("_overall"))
    return agg.select(stored.alias("stored_period"), "latest_period", F.to_date(mark).alias("mark"))


def parse_stored_period(text) -> int | None:
    """A stored ``YYYYPP`` period; blank means none, anything else non-numeric is an error."""
    if text is None or str(text).strip() == "":
        return None
    return int(str(text).strip())
