"""Jobs without a SQL statement of their result, checked against plain-Python
brute force over the (small, fixed-size) control tables, or against exact
counts."""

import hashlib
import json
import re
from collections import Counter

import pytest

from ledgerline.plans import hierarchy, modeling, quality, recon, sql_jobs
from ledgerline.plans.oracle import LINE_COLUMNS, VALID_LINES_SQL

from compare import duck

_EDGE = re.compile(r"^\s+|\s+$")


def py_path(levels, skip="ZZ9"):
    out = []
    for v in levels:
        if v is None or v.startswith(skip):
            continue
        name = _EDGE.sub("", v.replace("\r", "").replace("\n", "")).lower()
        if name and name not in out:
            out.append(name)
    return out


def py_lineage(text):
    if text is None:
        return None
    return [m.group(2).lower() for m in re.finditer(r"(['\"])(.*?)\1", text)]


def py_classify(hier_rows, rule_rows, levels, targets, rule_labels):
    by_root = {}
    for r in sorted(rule_rows, key=lambda r: -r["id"]):
        if r[rule_labels[1]] is None:
            continue
        by_root.setdefault(r["parent_node"], []).append(r)
    out = {}
    for h in hier_rows:
        path = set(py_path([h[c] for c in levels]))
        labels = (h[targets[0]], h[targets[1]])
        for r in by_root.get(h[levels[0]], []):
            nodes = py_lineage(r["lineage"])
            if nodes is None or set(nodes) <= path:
                labels = (r[rule_labels[0]], r[rule_labels[1]])
                break
        out[h["leaf_node"]] = labels
    return out


def rows(spark, sf, name):
    return [r.asDict() for r in spark.read.parquet(f"{sf}/{name}.parquet").collect()]


@pytest.mark.parametrize("sf_name", ["sf0.01", "odd"])
def test_center_labels(spark, data_root, sf_name):
    sf = f"{data_root}/{sf_name}"
    levels = [f"lvl_{i}" for i in range(1, 7)]
    want = py_classify(rows(spark, sf, "center_hier"), rows(spark, sf, "center_rules"), levels, ("segment", "sub_segment"), ("segment", "sub_segment"))
    got = {r.leaf_node: (r.segment, r.sub_segment) for r in hierarchy.classify_center_hierarchy(spark, sf).collect()}
    assert got == want
    loaded = {r.leaf_node: (r.segment, r.sub_segment) for r in hierarchy.hierarchy_lineage_load(spark, sf).collect()}
    assert loaded == want
    again = {r.leaf_node: (r.segment, r.sub_segment) for r in hierarchy.truncate_and_load(spark, sf).collect()}
    assert again == want


def test_account_labels(spark, sf001):
    levels = [f"lvl_{i}" for i in range(1, 8)]
    want = py_classify(rows(spark, sf001, "account_hier"), rows(spark, sf001, "account_rules"), levels, ("acct_type", "acct_sub_type"), ("type", "sub_type"))
    got = {r.leaf_node: (r.acct_type, r.acct_sub_type) for r in hierarchy.classify_account_hierarchy(spark, sf001).collect()}
    assert got == want


def test_paths(spark, sf001):
    want = {h["leaf_node"]: py_path([h[f"lvl_{i}"] for i in range(1, 7)]) for h in rows(spark, sf001, "center_hier")}
    got = {r.leaf_node: r.path for r in hierarchy.hierarchy_path(spark, sf001).collect()}
    assert got == want


def test_segment_leaves_and_filter(spark, sf001):
    levels = [f"lvl_{i}" for i in range(1, 7)]
    labels = py_classify(rows(spark, sf001, "center_hier"), rows(spark, sf001, "center_rules"), levels, ("segment", "sub_segment"), ("segment", "sub_segment"))
    leaves = {leaf for leaf, (seg, _) in labels.items() if seg is not None and seg.lower() == "retail" and leaf is not None}
    padded = {(l[0] + l[1:].zfill(7)) if l[:1] in "+-" and len(l) < 8 else l.zfill(8) for l in leaves}
    assert {r.leaf_key for r in hierarchy.segment_leaf_keys(spark, sf001).collect()} == padded
    lines = rows(spark, sf001, "copa_landing")
    want = sum(1 for r in lines if r["profit_center"] in leaves)
    assert hierarchy.filter_by_segment(spark, sf001).count() == want
    cov = {r.profit_center: (r.row_count, r.in_hierarchy, r.segment) for r in hierarchy.hierarchy_leaf_coverage(spark, sf001).collect()}
    counts = {}
    for r in lines:
        counts[r["profit_center"]] = counts.get(r["profit_center"], 0) + 1
    assert {k: v[0] for k, v in cov.items()} == counts
    assert all(v[1] == (k in labels) for k, v in cov.items())
    assert all(v[2] == (labels[k][0] if k in labels else None) for k, v in cov.items())


def text_form(v):
    if v is None:
        return "null"
    if hasattr(v, "isoformat") and hasattr(v, "hour"):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def test_fingerprints(spark, sf0001):
    business = [c.strip() for c in LINE_COLUMNS.split(",")]
    for r in quality.row_fingerprint(spark, sf0001).collect():
        text = "".join(text_form(r[c]) for c in business)
        assert r.integration_key == hashlib.md5(text.encode("utf-8")).hexdigest()


def test_annotations_match_flags(spark, sf001):
    cols, valid = duck(sf001, VALID_LINES_SQL)
    ann = quality.dq_annotate(spark, sf001)
    assert ann.filter("dq_record_status = 'valid'").count() == len(valid)
    bad = quality.dq_quarantine(spark, sf001)
    assert bad.count() == ann.count() - len(valid)
    assert {r.job_id for r in bad.select("job_id").distinct().collect()} == {"job-7"}
    for r in ann.filter("dq_record_status = 'invalid'").limit(200).collect():
        ids = [d[0] for d in r.dq_details]
        assert ids and len(ids) == len(set(ids))


def test_approx_keys_within_two_percent(spark, sf001):
    got = {r.table_name: r.approx_keys for r in modeling.approx_document_keys(spark, sf001).collect()}
    for table in ("copa_landing", "bex_feed"):
        _, exact = duck(sf001, f"SELECT count(*) FROM (SELECT DISTINCT doc_num, item_num, fiscal_yr_period FROM {table} "
                               "WHERE doc_num IS NOT NULL AND item_num IS NOT NULL AND fiscal_yr_period IS NOT NULL)")
        assert abs(got[table] - exact[0][0]) <= 0.02 * exact[0][0]


def test_verdict_follows_counts(spark, sf001):
    counts = {r.dataset: r for r in recon.layer_counts(spark, sf001).collect()}
    for v in recon.recon_verdict(spark, sf001).collect():
        c = counts[v.dataset]
        vals = [c.source_count, c.landing_count, c.bronze_count, c.silver_count]
        if any(x is None for x in vals):
            assert v.summary == ["incomplete"]
        else:
            assert v.status == ("overall success" if len(set(vals)) == 1 else "overall failed")
            assert len(v.summary) == 4


def test_created_table_schema(spark, sf001):
    got = [(r.ordinal, r.column_name, r.data_type) for r in sql_jobs.create_silver_table(spark, sf001).orderBy("ordinal").collect()]
    lines = spark.read.parquet(f"{sf001}/copa_landing.parquet")
    business = [(f.name, f.dataType.simpleString()) for f in lines.schema.fields][:18]
    want = business + [(c, "string") for c in ("integration_key", "job_id", "run_id", "extract_run_id")]
    assert [(n, t) for _, n, t in got] == want
    assert [o for o, _, _ in got] == list(range(1, 23))


def test_annotation_details_match_flags(spark, sf0001):
    flags = [
        ("f11", "`doc_num` IS NULL"), ("f12", "`customer_id` IS NULL"), ("f13", "`sales_qty` < 1 OR `sales_qty` > 5000"),
        ("f14", "`net_sales` < 0"), ("f15", "`accntng_prd` < 1 OR `accntng_prd` > 12"),
        ("f16", "`currency` NOT IN ('USD', 'CAD')"), ("f17", "`profit_center` = '#'"),
    ]
    from ledgerline.plans.oracle import _FLAGGED_LINES

    cols, rows = duck(sf0001, _FLAGGED_LINES)
    idx = {c: i for i, c in enumerate(cols)}
    ident = ["doc_num", "item_num", "fiscal_yr_period", "day", "hr", "source_file"]
    want = Counter(
        tuple(r[idx[c]] for c in ident) + (tuple(label for f, label in flags if r[idx[f]]),) for r in rows
    )
    got = Counter()
    for r in quality.dq_annotate(spark, sf0001).collect():
        labels = tuple(d[0] for d in r.dq_details)
        assert r.dq_record_status == ("invalid" if labels else "valid")
        got[tuple(r[c] for c in ident) + (labels,)] += 1
    assert got == want


def test_summary_flattens_to_report(spark, sf001):
    nested = recon.recon_summary(spark, sf001)
    report = {r.dataset: r for r in recon.recon_report(spark, sf001).collect()}
    for r in nested.collect():
        flat = report[r.dataset]
        assert r.count_info.silver["count"] == flat.silver_count
        assert r.count_info.landing["count"] == flat.landing_count
        assert (r.summary[-1] if r.summary else None) == flat.status
        assert r.count_info.bronze.identifier.startswith("erp.") or r.count_info.bronze.identifier.startswith("bronze.")
