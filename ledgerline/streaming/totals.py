"""Totals that follow a change feed: an aggregate that can take back what it added.

A table beside the totals keeps the deciding change of every line in each batch.
A newer change gives back the amounts of the one before and adds its own. A batch
reads the stored lines once and goes on with those that it changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.streaming.runner import BATCH_COLUMN, BatchTable, RunStats, drain, table_beside

RANK = {"insert": 0, "update_postimage": 1, "delete": 2}
SUM = T.DecimalType(28, 2)


def _change(values: Sequence[str]) -> Column:
    """Later versions are greater, then the stronger kind of change; the values decide between copies that differ."""
    return F.struct("_version", "_rank", *[f"_new_{v}" for v in values])


def deciding_changes(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For every line, the change that decides it: ``keys``, ``_version``, ``_rank`` and the new values."""
    kind = F.col("_change_type")
    rank = F.when(kind == "delete", RANK["delete"]).when(kind == "update_postimage", RANK["update_postimage"]).otherwise(RANK["insert"])
    rows = changes.filter(kind.isin(*RANK)).select(*keys, F.col("_commit_version").alias("_version"), rank.alias("_rank"), *[F.col(v).alias(f"_new_{v}") for v in values])
    return rows.groupBy(*keys).agg(F.max(_change(values)).alias("_last")).select(*keys, "_last.*")


def amounts_moved(arrived: DataFrame, known: DataFrame, keys: Sequence[str], groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """What the lines that ``arrived`` add to and take from the totals of ``groups``, given the lines ``known`` before.

    Columns: ``groups``, ``line_count``, and for each measure its amount and the number of values in it.
    """
    change = _change([*groups, *measures])
    touched = arrived.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)])
    same_line = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    both = arrived.withColumn("_known", F.lit(False)).unionByName(known.join(touched, same_line, "left_semi").withColumn("_known", F.lit(True)))
    lines = both.groupBy(*keys).agg(F.max(change).alias("_last"), F.max(F.when(F.col("_known"), change)).alias("_old")).filter(~F.col("_last").eqNullSafe(F.col("_old")))
    steps = lines.select(F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("change")), F.struct(F.lit(1).alias("sign"), F.col("_last").alias("change")))).alias("step"))
    sign = F.col("sign").cast("long")
    sums = [c for m in measures for c in ((F.col(f"_new_{m}") * F.col("sign")).cast(SUM).alias(m), F.when(F.col(f"_new_{m}").isNull(), 0).otherwise(sign).alias(f"{m}_values"))]
    return steps.select("step.sign", "step.change.*").filter(F.col("_rank") != RANK["delete"]).select(*[F.col(f"_new_{g}").alias(g) for g in groups], sign.alias("line_count"), *sums)


class TotalsTable:
    """Totals stored once for each batch; the latest ones are current.

    A batch adds its amounts to the totals of the batch before and overwrites its
    own partition, so a replay changes nothing. Groups without lines stay in the
    files with a count of 0 and are left out when read.
    """

    def __init__(self, spark: SparkSession, table: str, groups: Sequence[str], moved: DataFrame):
        self.groups, self.rows = list(groups), BatchTable(spark, table, moved)
        self.sums = [c for c in moved.columns if c not in self.groups]
        self.measures = [c for c in self.sums if f"{c}_values" in self.sums]

    def _before(self, session: SparkSession, batch_id: int | None) -> DataFrame:
        session.catalog.refreshTable(self.rows.table)
        stored = session.table(self.rows.table)
        earlier = stored if batch_id is None else stored.filter(F.col(BATCH_COLUMN) < batch_id)
        last = earlier.agg(F.max(BATCH_COLUMN)).first()[0]
        return stored.filter(F.col(BATCH_COLUMN) == (-1 if last is None else last)).drop(BATCH_COLUMN)

    def add(self, moved: DataFrame, batch_id: int) -> None:
        both = self._before(moved.sparkSession, batch_id).unionByName(moved)
        totals = both.groupBy(*self.groups).agg(*[F.sum(c).cast(both.schema[c].dataType).alias(c) for c in self.sums])
        self.rows.write_derived(totals, batch_id)

    def read(self) -> DataFrame:
        """The current totals; a measure without values is NULL."""
        sums = [F.when(F.col(f"{m}_values") > 0, F.col(m)).alias(m) for m in self.measures]
        return self._before(self.rows.spark, None).filter("line_count > 0").select(*self.groups, "line_count", *sums)


def maintain_totals(changes: DataFrame, table: str, checkpoint: str, keys: Sequence[str], groups: Sequence[str], measures: Sequence[str]) -> tuple[TotalsTable, RunStats]:
    """Bring the totals of ``groups`` up to date with the changes that the stream has not delivered yet."""
    spark, values = changes.sparkSession, [*groups, *measures]
    lines = BatchTable(spark, table_beside(table, "lines"), deciding_changes(changes, keys, values))
    totals = TotalsTable(spark, table, groups, amounts_moved(lines.read(), lines.read(), keys, groups, measures))

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines.write(deciding_changes(batch, keys, values), batch_id)
        totals.add(amounts_moved(lines.rows_of_batches([batch_id]), lines.rows_of_others(spark, batch_id), keys, groups, measures), batch_id)

    return totals, drain(changes.writeStream.foreachBatch(handle), checkpoint, spark)
