"""Restart and replay behaviour of the streaming stages on a small landing folder."""

from decimal import Decimal
from ledgerline.sources.workspace import Workspace
from ledgerline.streaming.runner import BatchTable

SCHEMA = "id int, qty int, day string"


def test_batch_table_replay_overwrites_its_partition(spark):
    ws = Workspace(spark)
    rows = spark.createDataFrame([(1, 1, "d"), (2, 2, "d")], SCHEMA)
    t = BatchTable(spark, ws.table("silver.t"), rows)
    t.write(rows, 0)
    t.write(rows, 0)
    t.write(rows.limit(1), 1)
    assert t.read().count() == 3
