"""Physical plan shape: no Python in the plans, filters reach the scans."""

import pytest

from ledgerline.plans import changes, columns, hierarchy, marks, modeling, quality, recon

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")

JOBS = {
    "dq_annotate": quality.dq_annotate,
    "dq_summary": quality.dq_summary,
    "row_fingerprint": quality.row_fingerprint,
    "dedup_business_rows": quality.dedup_business,
    "classify_center_hierarchy": hierarchy.classify_center_hierarchy,
    "filter_by_segment": hierarchy.filter_by_segment,
    "watermark_fiscal_lookback": marks.watermark_fiscal_lookback,
    "layer_counts": recon.layer_counts,
    "combine_feeds": modeling.combine_feeds,
    "lookup_surrogate_keys": modeling.lookup_surrogate_keys,
    "scd2_merge": modeling.scd2_merge,
    "diff_snapshots": changes.diff_snapshots,
    "incremental_filter": columns.incremental_filter,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "job, pushed",
    [
        (columns.incremental_filter, "GreaterThanOrEqual(changed_on"),
        (changes.read_changes, "GreaterThan(_commit_version"),
        (changes.rows_of_run, "EqualTo(extract_run_id"),
    ],
)
def test_filters_reach_the_scan(spark, sf0001, job, pushed):
    plan = plan_text(job(spark, sf0001))
    assert "PushedFilters" in plan and pushed in plan, plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(marks.watermark_max(spark, sf0001))
    assert "ReadSchema: struct<request_id:bigint>" in plan, plan


def test_hierarchy_labels_broadcast_the_rules(spark, sf0001):
    plan = plan_text(hierarchy.classify_center_hierarchy(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
