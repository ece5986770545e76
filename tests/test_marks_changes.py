"""Watermarks, change feeds, upsert and dimension history on small rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators import changes as c
from ledgerline.operators import modeling as m
from ledgerline.operators import watermarks as w
from ledgerline.operators.maintenance import upsert

LEDGER = [
    (2023, 12, dt.datetime(2024, 1, 3)),
    (2024, 1, dt.datetime(2024, 2, 2)),
    (2024, 9, dt.datetime(2024, 10, 2)),
    (2024, 10, dt.datetime(2024, 11, 4)),
    (2024, 11, dt.datetime(2024, 12, 3)),
]


@pytest.mark.parametrize(
    "stored, expected",
    [(None, dt.date(2024, 12, 3)), (202411, dt.date(2024, 12, 3)), (202410, dt.date(2024, 10, 2)),
     (202401, dt.date(2024, 1, 3)), (202405, None)],
)
def test_fiscal_lookback(spark, stored, expected):
    df = spark.createDataFrame(LEDGER, "y int, p int, ts timestamp_ntz")
    row = w.watermark_fiscal_lookback(df, "y", "p", "ts", stored).first()
    assert row.latest_period == 202411
    assert row.mark == expected


def test_periods_compare_as_numbers(spark):
    df = spark.createDataFrame(LEDGER, "y int, p int, ts timestamp_ntz")
    assert w.latest_fiscal_period(df, "y", "p", "ts").first().latest_period == 202411


def test_empty_marks_are_null(spark):
    df = spark.createDataFrame([], "v bigint, d date, e date")
    assert w.watermark_max(df, "v").first().max_value is None
    assert w.watermark_load_date(df, "d").first().max_load_date is None
    assert w.watermark_validity(df, "d", "e").first()[1] is None


def test_version_parsing():
    assert c.parse_version(None) is None
    assert c.parse_version("12") == 12
    with pytest.raises(ValueError):
        c.parse_version("v12")


FEED_SCHEMA = "k string, v int, _change_type string, _commit_version bigint"
KEYS, VALUES = ["k"], ["v"]


def feed_rows():
    return [
        ("a", 1, "insert", 1), ("a", 1, "update_preimage", 2), ("a", 2, "update_postimage", 2),
        ("b", 5, "insert", 1), ("b", 5, "delete", 3), ("b", 5, "delete", 3),
        ("c", 9, "insert", 2),
    ]


def test_apply_changes(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    now = {r.k: r.v for r in c.apply_changes(feed, KEYS, VALUES).collect()}
    assert now == {"a": 2, "c": 9}
    then = {r.k: r.v for r in c.apply_changes(feed, KEYS, VALUES, max_version=1).collect()}
    assert then == {"a": 1, "b": 5}


snapshots = st.dictionaries(st.sampled_from("abcdefg"), st.one_of(st.none(), st.integers(0, 3)), max_size=7)


@settings(max_examples=15, deadline=None)
@given(old=snapshots, new=snapshots)
def test_diff_then_apply_gives_new(spark, old, new):
    o = spark.createDataFrame(list(old.items()), "k string, v int")
    n = spark.createDataFrame(list(new.items()), "k string, v int")
    diff = c.diff_snapshots(o, n, KEYS, VALUES, 9)
    base = o.selectExpr("k", "v", "'insert' AS _change_type", "CAST(1 AS BIGINT) AS _commit_version")
    rebuilt = {r.k: r.v for r in c.apply_changes(base.unionByName(diff), KEYS, VALUES).collect()}
    assert rebuilt == new


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {"a": 1, "b": 3, "c": 4}


def test_scd2_history_has_no_overlap_and_one_current(spark):
    d = dt.date
    rows = [
        ("c1", 1, "A", "S1", None, None, "US", d(2020, 1, 1)),
        ("c1", 2, "A", "S1", None, None, "US", d(2021, 1, 1)),
        ("c1", 3, "B", "S1", None, None, "US", d(2022, 1, 1)),
        ("c1", 4, "B", "S1", None, None, None, d(2023, 1, 1)),
        ("c2", 1, "Z", None, None, None, None, d(2020, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "cust_id string, obj_vrs int, cust_name string, cust_sgmt_id string, cust_chain_id string, parnt_id string, country string, effective_date date")
    out = m.scd2_merge(df, "cust_id", "obj_vrs", ["cust_name", "cust_sgmt_id", "cust_chain_id", "parnt_id", "country"])
    got = {(r.cust_id, r.obj_vrs): (r.effective_date, r.expiration_date, r.curr_flg) for r in out.collect()}
    assert got == {
        ("c1", 1): (d(2020, 1, 1), d(2021, 12, 31), "N"),
        ("c1", 3): (d(2022, 1, 1), d(2022, 12, 31), "N"),
        ("c1", 4): (d(2023, 1, 1), d(9999, 12, 31), "Y"),
        ("c2", 1): (d(2020, 5, 5), d(9999, 12, 31), "Y"),
    }
    assert m.validity_overlaps(out).count() == 0


def test_surrogate_lookup_defaults(spark):
    d = dt.date
    dim = spark.createDataFrame(
        [("c1", 1, d(2020, 1, 1), d(2020, 12, 31)), ("c1", 2, d(2020, 6, 1), d(9999, 12, 31))],
        "cust_id string, obj_vrs int, effective_date date, expiration_date date",
    )
    fact = spark.createDataFrame(
        [("c1", d(2020, 3, 1)), ("c1", d(2020, 7, 1)), ("c1", d(2019, 1, 1)), (None, d(2020, 7, 1)), ("zz", d(2020, 7, 1))],
        "customer_id string, posting_date date",
    )
    got = [(r.customer_id, r.cust_key, r.cust_obj_vrs) for r in m.lookup_surrogate_keys(fact, dim).orderBy("posting_date", "customer_id").collect()]
    assert sorted(got, key=str) == sorted([("c1", "#", 1), ("c1", "c1", 1), ("c1", "c1", 2), (None, "#", 1), ("zz", "#", 1)], key=str)


def test_validity_overlaps_edges(spark):
    d = dt.date
    rows = [
        ("c", 1, d(2020, 1, 1), d(9999, 12, 31)),
        ("c", 2, d(2021, 6, 1), d(2023, 1, 1)),
        ("c", 3, d(2023, 1, 1), d(2023, 2, 1)),
        ("c", 4, d(2024, 5, 1), d(2024, 4, 1)),
        ("c", 5, None, d(2024, 4, 1)),
        ("c", 2, d(2021, 6, 1), d(2023, 1, 1)),
        ("e", 1, d(2020, 1, 1), d(2020, 12, 31)),
        ("e", 2, d(2021, 1, 1), d(2021, 12, 31)),
    ]
    df = spark.createDataFrame(rows, "cust_id string, obj_vrs int, effective_date date, expiration_date date")
    got = sorted((r.cust_id, r.obj_vrs_a, r.obj_vrs_b) for r in m.validity_overlaps(df).collect())
    assert got == [("c", 1, 2), ("c", 1, 3), ("c", 2, 3)]


def test_lookup_shuffle_fallback_matches_broadcast(spark):
    d = dt.date
    dim_rows = [("hot", 1, d(2020, 1, 1), d(2020, 12, 31)), ("hot", 2, d(2021, 1, 1), d(9999, 12, 31))]
    dim_rows += [(f"c{i}", 1, d(2020, 1, 1), d(9999, 12, 31)) for i in range(20)]
    dim = spark.createDataFrame(dim_rows, "cust_id string, obj_vrs int, effective_date date, expiration_date date")
    # One customer holds most fact rows, the rest are spread out.
    facts = [("hot", d(2020 + (i % 3), 6, 1)) for i in range(300)] + [(f"c{i % 25}", d(2022, 1, 1)) for i in range(60)]
    fact = spark.createDataFrame(facts, "customer_id string, posting_date date")
    cols = ["customer_id", "posting_date", "cust_key", "cust_obj_vrs"]
    small = sorted(tuple(r[c] for c in cols) for r in m.lookup_surrogate_keys(fact, dim).collect())
    big = sorted(tuple(r[c] for c in cols) for r in m.lookup_surrogate_keys(fact, dim, broadcast_max_rows=0).collect())
    assert small == big and len(small) == 360
    plan = m.lookup_surrogate_keys(fact, dim, broadcast_max_rows=0)._jdf.queryExecution().executedPlan().toString()
    # Above the broadcast bound the hot customer's rows are spread over salt buckets.
    assert "_lsalt" in plan and "_rsalt" in plan
