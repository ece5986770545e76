"""Checkpointed incremental runs on Structured Streaming.

A run processes what is available (``trigger(availableNow=True)``), stops, and
resumes from its checkpoint next time. ``foreachBatch`` is at-least-once, so
batch writes go through ``BatchTable``: each micro-batch overwrites its own
partition (named by the batch id) of the target, and a replayed batch replaces
what its first attempt wrote instead of adding to it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from ledgerline.operators.scripts import run_sql_template

BATCH_COLUMN = "batch_id"


@dataclass
class RunStats:
    """What one drained run processed: its micro-batch ids and input rows."""

    batches: list[int] = field(default_factory=list)
    input_rows: int = 0


class _RunProgress(StreamingQueryListener):
    """Collects the progress reports of one query run, all of them (the
    query's own ``recentProgress`` keeps only the latest ones)."""

    def __init__(self):
        self.rows: dict[str, dict[int, int]] = {}
        self.finished: set[str] = set()
        self.cond = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        with self.cond:
            self.rows.setdefault(str(p.runId), {})[int(p.batchId)] = int(p.numInputRows or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.cond:
            self.finished.add(str(event.runId))
            self.cond.notify_all()


def drain(
    writer: DataStreamWriter,
    checkpoint: str,
    spark: SparkSession,
    to_table: str | None = None,
    path: str | None = None,
    report_timeout: float = 600.0,
) -> RunStats:
    """Start the stream with ``availableNow``, wait until the available input
    is processed, and report the batches and rows of this run."""
    listener = _RunProgress()
    spark.streams.addListener(listener)
    try:
        w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        if to_table:
            q: StreamingQuery = w.toTable(to_table)
        else:
            q = w.start(path) if path else w.start()
        q.awaitTermination()
        run = str(q.runId)
        with listener.cond:
            if not listener.cond.wait_for(lambda: run in listener.finished, timeout=report_timeout):
                raise TimeoutError(f"no final progress report of stream run {run} within {report_timeout:.0f} s; its counts would be partial")
            seen = dict(listener.rows.get(run, {}))
    finally:
        spark.streams.removeListener(listener)
    stats = RunStats()
    for batch_id in sorted(seen):
        stats.input_rows += seen[batch_id]
        if seen[batch_id] > 0:
            stats.batches.append(batch_id)
    return stats


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, mode: str = "append", path: str | None = None) -> RunStats:
    """Drain a stream into a catalog table with a checkpoint (file sinks
    support only ``append``); a restart without new input adds nothing."""
    writer = stream.writeStream.format("parquet").outputMode(mode)
    if path:
        writer = writer.option("path", path)
    return drain(writer, checkpoint, stream.sparkSession, to_table=table)


def table_beside(table: str, suffix: str) -> str:
    """The name of a further table in the same database, quoted like ``table``."""
    return f"{table[:-1]}__{suffix}`" if table.endswith("`") else f"{table}__{suffix}"


class BatchTable:
    """A table written one micro-batch at a time, replay-safe.

    The table is partitioned by ``batch_id``. ``write(df, batch_id)``
    overwrites exactly that partition. For SQL templates, ``open_batch``
    clears the batch's partition and returns a per-batch table located at the
    partition's folder, which the template can ``INSERT INTO`` any number of
    times; ``close_batch`` drops that table (its files stay) and refreshes the
    target. A replayed batch therefore replaces what its first attempt wrote,
    and every row is written once.
    """

    def __init__(self, spark: SparkSession, table: str, template: DataFrame):
        self.spark = spark
        self.table = table
        self.columns = template.columns
        self._types = [(f.name, f.dataType.simpleString()) for f in template.schema.fields]
        cols = ", ".join(f"`{n}` {t}" for n, t in self._types)
        # A managed table: its files live in the database's folder, the run workspace.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `{BATCH_COLUMN}` bigint) USING parquet "
            f"PARTITIONED BY (`{BATCH_COLUMN}`)"
        )
        info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").first()
        self.location = info["data_type"].rstrip("/")

    def _partition(self, batch_id: int) -> str:
        return f"PARTITION (`{BATCH_COLUMN}` = {int(batch_id)})"

    def write(self, df: DataFrame, batch_id: int) -> None:
        view = f"_batch_rows_{abs(hash((self.table, batch_id)))}"
        df.select(*[f"`{c}`" for c in self.columns]).createOrReplaceTempView(view)
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.table} {self._partition(batch_id)} SELECT * FROM {view}")
        df.sparkSession.catalog.dropTempView(view)

    def write_derived(self, df: DataFrame, batch_id: int) -> None:
        """Like ``write``, for rows computed from other batches of this table, which Spark does not let overwrite it."""
        session = df.sparkSession
        name = self.open_batch(session, batch_id)
        try:
            df.select(*[f"`{c}`" for c in self.columns]).write.insertInto(name)
        finally:
            self.close_batch(session, batch_id)

    def _batch_table(self, batch_id: int) -> str:
        return table_beside(self.table, f"batch_{int(batch_id)}")

    def open_batch(self, session: SparkSession, batch_id: int) -> str:
        empty = ", ".join(f"CAST(NULL AS {t}) AS `{n}`" for n, t in self._types)
        session.sql(f"INSERT OVERWRITE TABLE {self.table} {self._partition(batch_id)} SELECT {empty} WHERE false")
        name = self._batch_table(batch_id)
        cols = ", ".join(f"`{n}` {t}" for n, t in self._types)
        session.sql(f"DROP TABLE IF EXISTS {name}")
        session.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{self.location}/{BATCH_COLUMN}={int(batch_id)}'")
        return name

    def close_batch(self, session: SparkSession, batch_id: int) -> None:
        session.sql(f"DROP TABLE IF EXISTS {self._batch_table(batch_id)}")
        session.sql(f"REFRESH TABLE {self.table}")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).drop(BATCH_COLUMN)

    def rows_of_others(self, session: SparkSession, batch_id: int) -> DataFrame:
        """All rows but those of one micro-batch."""
        session.catalog.refreshTable(self.table)
        return session.table(self.table).filter(F.col(BATCH_COLUMN) != int(batch_id)).drop(BATCH_COLUMN)

    def rows_of_batches(self, batch_ids: list[int]) -> DataFrame:
        """Rows written by the given micro-batches (a partition filter)."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).filter(F.col(BATCH_COLUMN).isin(*batch_ids)).drop(BATCH_COLUMN)


def run_template_on_batch(
    batch: DataFrame,
    batch_id: int,
    template: str,
    options: Mapping[str, object],
    target: BatchTable,
    view_key: str,
    target_key: str = "target_table_name",
    more: Mapping[str, BatchTable] | None = None,
) -> None:
    """Expose the batch as a view in the batch's own session and run the SQL
    script's statements with each target bound to the batch's own partition.

    ``more`` names further tables that the script writes. ``$$existing_table_name``
    (for these ``$$existing_`` and their name) holds a target's rows without this
    batch's, so a script can look up what is already there and a replay, which
    overwrites all of the batch's partitions, finds the same.
    """
    session = batch.sparkSession
    view = f"{view_key}_{int(batch_id)}"
    batch.createOrReplaceTempView(view)
    targets = {target_key: (target, "existing_table_name")} | {key: (table, f"existing_{key}") for key, table in (more or {}).items()}
    names, views = {view_key: view}, [view]
    for key, (table, existing_key) in targets.items():
        names |= {key: table.open_batch(session, batch_id), existing_key: f"{existing_key}_{view}"}
        views.append(names[existing_key])
        table.rows_of_others(session, batch_id).createOrReplaceTempView(names[existing_key])
    try:
        run_sql_template(session, template, {**options, **names})
    finally:
        for table, _ in targets.values():
            table.close_batch(session, batch_id)
        for name in views:
            session.catalog.dropTempView(name)


def microbatch_sql(
    stream: DataFrame,
    template: str,
    options: Mapping[str, object],
    target: BatchTable,
    checkpoint: str,
    view_key: str = "bronze_temp_table_name",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> RunStats:
    """Run a SQL template on every micro-batch of a stream until drained."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        run_template_on_batch(rows, batch_id, template, options, target, view_key)

    return drain(stream.writeStream.foreachBatch(handle), checkpoint, stream.sparkSession)
