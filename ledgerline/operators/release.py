"""Moving corrected rows from quarantine to silver, safe against stops.

Both tables are stored in numbered parts. Release ``n`` writes its rows to part
``n`` of silver and what stays to part ``n`` of the quarantine, then records that
it is done. A release that stopped before that is run again under its number and
overwrites what it had written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality as q
from ledgerline.operators.audit import audit_row, utc_now, write_audit
from ledgerline.streaming.runner import BatchTable


@dataclass
class Quarantine:
    """Silver, its quarantine, and the audit folder that says which release was the last to finish."""

    spark: SparkSession
    silver: BatchTable
    held: BatchTable
    audit_path: str
    dataset_id: int

    def last_release(self) -> int:
        """The number of the last finished release, 0 for the first load."""
        done = self.spark.read.parquet(self.audit_path).filter((F.col("layer") == "release") & (F.col("control_table_id") == self.dataset_id) & (F.col("execution_status") == "SUCCEEDED"))
        return int(done.agg(F.max(F.col("run_id").cast("int"))).first()[0])

    def finish(self, number: int, checked: int, released: int, start) -> None:
        write_audit(
            audit_row(self.spark, control_table_id=self.dataset_id, layer="release", source_table=self.held.table, target_table=self.silver.table, status="SUCCEEDED",
                      source_count=checked, target_count=released, start=start, job_id="release", run_id=str(number)),
            self.audit_path,
        )

    def load(self, lines: DataFrame, rules: list[q.QualityRule], business: list[str]) -> None:
        """The first load: distinct valid business rows to silver, invalid rows to quarantine."""
        start = utc_now()
        self.silver.write(q.passing_rows(lines, rules).select(*business).distinct().withColumn("released_rows", F.lit(0).cast("long")), 0)
        self.held.write(lines.filter(q.failed_any(rules)), 0)
        self.finish(0, 0, 0, start)

    def rows(self) -> DataFrame:
        """What is in quarantine now."""
        return self.held.rows_of_batches([self.last_release()])

    def release(self, correct: Callable[[DataFrame], DataFrame], rules: list[q.QualityRule], business: list[str]) -> int:
        """Correct the quarantined rows, and move those that pass the rules now to silver, once for each business row that it lacks.

        Rows that still fail stay as they were. Returns the release's number.
        """
        start, number = utc_now(), self.last_release() + 1
        before = self.rows()
        checked = correct(before.withColumn("_before", F.struct(*before.columns))).withColumn("_fails", q.failed_any(rules))
        moved = checked.filter("NOT _fails").groupBy(*business).agg(F.count(F.lit(1)).alias("released_rows"))
        known = self.silver.rows_of_others(self.spark, number).select(*business, F.lit(None).cast("long").alias("released_rows"))
        # One grouping of both sides treats NULL as equal to NULL, which a join on the columns would not.
        new = moved.unionByName(known).groupBy(*business).agg(F.max("released_rows").alias("released_rows"), F.count_if(F.col("released_rows").isNull()).alias("_known"))
        self.silver.write_derived(new.filter("_known = 0").drop("_known"), number)
        self.held.write_derived(checked.filter("_fails").select("_before.*"), number)
        self.finish(number, before.count(), self.silver.rows_of_batches([number]).count(), start)
        return number
