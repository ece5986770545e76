"""Finance reports on small made-up lines, and their laws on whole tables."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reconcile, reports
from ledgerline.operators.modeling import current_state
from ledgerline.plans import recon
from ledgerline.plans import reports as jobs
from ledgerline.sources.tables import read_table

LINE = "doc_num string, item_num int, fiscal_yr_period string, profit_center string, gl_account string, net_sales decimal(18,2), gross_profit decimal(18,2), changed_on int, source_file string"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [
            ("a", 1, "2024001", "10", "7", D("5.00"), D("1.00"), 1, "f1"),
            ("a", 1, "2024001", "10", "7", D("6.00"), D("2.00"), 2, "f2"),
            ("b", 1, "2024003", "10", "7", D("4.00"), None, 1, "f1"),
            ("c", 1, "2025001", "11", "7", D("3.00"), D("1.00"), 1, "f1"),
            ("d", 1, "2024001", "#", None, None, None, 1, "f1"),
            ("e", None, "2024001", "10", "7", D("99.00"), D("9.00"), 1, "f1"),
        ],
        LINE,
    )


def test_segment_profit_sums_and_runs_up_within_the_year(spark, lines):
    centers = spark.createDataFrame([("10", "Retail"), ("10", "Retail"), ("11", "Retail")], "leaf_node string, segment string")
    accounts = spark.createDataFrame([("7", "Revenue")], "leaf_node string, acct_type string")
    got = {tuple(r) for r in reports.segment_profit(lines, centers, accounts).collect()}
    assert got == {
        ("Retail", "Revenue", "2024001", D("6.00"), D("2.00"), D("6.00"), D("2.00")),
        ("Retail", "Revenue", "2024003", D("4.00"), None, D("10.00"), D("2.00")),
        ("Retail", "Revenue", "2025001", D("3.00"), D("1.00"), D("3.00"), D("1.00")),
        (None, None, "2024001", None, None, None, None),
    }


def test_rollup_counts_a_line_in_every_node_above_its_leaf(spark, lines):
    hier = spark.createDataFrame(
        [("10", "All", " East\n"), ("11", "ALL", "West"), ("12", "all", "west"), ("13", None, "")], "leaf_node string, lvl_1 string, lvl_2 string"
    )
    got = {tuple(r) for r in reports.hierarchy_rollup(lines, hier).collect()}
    assert got == {
        ("all", 1, 3, 3, D("13.00"), D("3.00")),
        ("all > east", 2, 1, 2, D("10.00"), D("2.00")),
        ("all > west", 2, 2, 1, D("3.00"), D("1.00")),
    }


def test_segment_profit_adds_up_to_the_current_state(spark, sf0001):
    total = current_state(read_table(spark, sf0001, "copa_landing")).agg(F.sum("net_sales")).first()[0]
    assert jobs.segment_profit_report(spark, sf0001).agg(F.sum("net_sales")).first()[0] == total


def test_reporting_aggregate_reads_only_its_columns(spark, sf0001):
    from ledgerline.plans.modeling import reporting_aggregate

    plan = reporting_aggregate(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "line_text" not in plan and "cost_of_sales" not in plan


def test_gold_check_decides_the_verdict_only_where_there_is_gold(spark):
    rows = spark.createDataFrame(
        [(1, 5, 5, 5, 5, 9, 9), (2, 5, 5, 5, 5, 9, 8), (3, 5, 5, 5, 5, None, None), (4, None, 5, 5, 5, 9, 9)],
        "id int, source_count long, landing_count long, bronze_count long, silver_count long, silver_keys long, gold_keys long",
    )
    got = {r.id: r.s for r in rows.select("id", reconcile.verdict_messages(("silver_keys", "gold_keys")).alias("s")).collect()}
    assert got[1][-2:] == ["silver to gold passed", "overall success"]
    assert got[2][-2:] == ["silver to gold failed", "overall failed"]
    assert got[3][-2:] == ["bronze to silver passed", "overall success"]
    assert got[4] == ["incomplete"]


def test_reconcile_through_gold_covers_both_actuals_processes(spark, sf0001):
    config = read_table(spark, sf0001, "pipeline_config").filter("interface_active = 'Y' AND process_name IN ('FIN_ACTUALS_DELTA', 'FIN_ACTUALS_BEX')")
    rows = recon.reconcile_through_gold(spark, sf0001).collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in config.collect())
    gold = {r.id for r in config.filter("is_gold_enable IN ('Y', 'y')").collect()}
    assert {r.id for r in rows if r.gold_keys is not None} == gold
