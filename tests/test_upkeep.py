"""Totals, members and releases under other batch sizes, orders, stops and replays."""

from collections import Counter
from decimal import Decimal

import pytest
from ledgerline.plans import upkeep
from ledgerline.sources.workspace import Workspace
from ledgerline.streaming.runner import BatchTable, run_template_on_batch
from ledgerline.streaming.totals import amounts_moved, deciding_changes, maintain_totals

CHANGE = "line int, grp string, amount decimal(18,2), _change_type string, _commit_version long"
# Made-up commits: a line moves to another group, one is deleted, one has no amount, one group has no name.
CHANGES = [
    (1, "a", "5.00", "insert", 1), (2, "a", "7.50", "insert", 1), (3, "b", None, "insert", 1), (4, "c", "1.00", "insert", 2), (5, None, "2.00", "insert", 2),
    (1, "a", "5.00", "update_preimage", 3), (1, "b", "6.00", "update_postimage", 3), (4, "c", "1.00", "delete", 4), (2, "a", "9.00", "update_postimage", 4),
    (2, "a", "9.00", "update_postimage", 4), (3, "d", None, "update_postimage", 5), (6, "e", "3.00", "insert", 6), (6, "e", "3.00", "delete", 6),
]
TOTALS = {("a", 1, "9.00"), ("b", 1, "6.00"), (None, 1, "2.00"), ("d", 1, None)}


@pytest.mark.parametrize("parts", [[CHANGES], [CHANGES[i : i + 3] for i in range(0, 13, 3)], [CHANGES[i::4] for i in (3, 1, 2, 0)]])
def test_totals_for_any_batches_and_a_replay(spark, parts):
    ws = Workspace(spark)
    found = []
    for part in parts:
        rows = [(line, grp, amount and Decimal(amount), kind, version) for line, grp, amount, kind, version in part]
        spark.createDataFrame(rows, CHANGE).coalesce(1).write.mode("append").parquet(ws.path("feed"))
        stream = spark.readStream.schema(CHANGE).parquet(ws.path("feed"))
        totals, stats = maintain_totals(stream, ws.table("gold.t"), ws.path("chk"), ["line"], ["grp"], ["amount"])
        found.append(stats.input_rows)
    read = lambda: {(r.grp, r.line_count, r.amount and str(r.amount)) for r in totals.read().collect()}
    assert read() == TOTALS and sum(found) == len(CHANGES)
    # A batch that is delivered again adds to the totals before it, not to its own.
    moved = spark.createDataFrame([("z", 1, Decimal(4), 1)], totals.rows.read().schema)
    totals.add(moved, 99)
    totals.add(moved, 99)
    assert read() == TOTALS | {("z", 1, "4.00")}


def test_lines_are_followed_in_joins_without_python_for_each(spark):
    read = lambda rows: deciding_changes(spark.createDataFrame([(line, grp, Decimal(amount), kind, version) for line, grp, amount, kind, version in rows], CHANGE), ["line"], ["grp", "amount"])
    known = read([(1, "a", 5, "insert", 1), (2, "a", 7, "insert", 3), (None, "a", 1, "insert", 1), (4, "a", 2, "insert", 1)])
    arrived = read([(1, "b", 6, "update_postimage", 2), (2, "b", 8, "update_postimage", 2), (None, "a", 1, "delete", 2), (5, "c", 3, "insert", 2)])
    moved = amounts_moved(arrived, known, ["line"], ["grp"], ["amount"])
    assert sorted((r.grp, r.line_count, int(r.amount), r.amount_values) for r in moved.collect()) == [("a", -1, -5, -1), ("a", -1, -1, -1), ("b", 1, 6, 1), ("c", 1, 3, 1)]
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Python" not in plan and "Pandas" not in plan


def test_stop_between_the_dimension_and_the_facts(spark):
    ws = Workspace(spark)
    members = spark.createDataFrame([("1", False)], "cust_id string, placeholder boolean")
    lines = spark.createDataFrame([("d", 1, "p", c, None, None) for c in ("1", "2", None, "2")], "doc_num string, item_num int, fiscal_yr_period string, customer_id string, net_sales decimal(18,2), gross_profit decimal(18,2)")
    dimension, fact = BatchTable(spark, ws.table("gold.m"), members), BatchTable(spark, ws.table("gold.f"), lines)
    dimension.write(members, -1)
    first, _ = upkeep.NEW_MEMBERS_SCRIPT.split(";")
    run = lambda script, batch_id: run_template_on_batch(lines, batch_id, script, {}, fact, "silver_temp_table_name", more={"dimension_table_name": dimension})
    with pytest.raises(Exception, match="(?i)nowhere"):
        run(f"{first}; INSERT INTO nowhere SELECT 1", 0)
    assert fact.read().count() == 0
    for batch_id in (0, 0, 1):
        run(upkeep.NEW_MEMBERS_SCRIPT, batch_id)
    assert sorted(tuple(r) for r in dimension.read().collect()) == [("#", True), ("1", False), ("2", True)]
    assert Counter(r.customer_id for r in fact.read().collect()) == {"1": 2, "2": 4, "#": 2}
