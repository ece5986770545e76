"""Path normalising, rule labelling and segment leaves on the worked hierarchy."""

from pyspark.sql import functions as F

from ledgerline.operators import hierarchy as h

RULES = [
    (1, "EAST", "general", "ALL", '["ALL", "EAST"]'),
    (2, "EAST", "retail", "ALL", "[ 'ALL' , 'EAST' , 'RETAIL' ]"),
    (3, "WEST", "depot", "ALL", '["ZZ9 WEST"]'),
    (4, "SKIP", None, "ALL", '["ALL"]'),
    (5, "OTHER", "any", "MISC", None),
]
HIER = [
    ("ALL", " East ", "Ret\r\nail", "1", None, None),
    ("ALL", "East", "Online", "22", None, None),
    ("ALL", "Retail", "East", "333", None, None),
    ("ALL", "ZZ9 West", "Depot", "4444", None, None),
    ("all", "East", "Retail", "55555", "OLD", "old"),
    ("MISC", "", "", "6", None, None),
    ("ALL", "East", None, "7", None, None),
    ("ALL", "East\t", "Retail", "01", None, None),
    ("ALL", "East", "Retail", "-12", None, None),
]


def frames(spark):
    rules = spark.createDataFrame(RULES, "id int, segment string, sub_segment string, parent_node string, lineage string")
    hier = spark.createDataFrame(HIER, "lvl_1 string, lvl_2 string, lvl_3 string, leaf_node string, segment string, sub_segment string")
    return hier, rules


def test_labels(spark):
    hier, rules = frames(spark)
    out = h.classify_hierarchy(hier, rules, "segment", "sub_segment", "segment", "sub_segment", "ZZ9")
    got = {r.leaf_node: (r.segment, r.sub_segment) for r in out.collect()}
    assert got["1"] == ("EAST", "retail")
    assert got["22"] == ("EAST", "general")
    assert got["333"] == ("EAST", "retail")
    assert got["4444"] == (None, None)
    assert got["55555"] == ("OLD", "old")
    assert got["6"] == ("OTHER", "any")
    assert got["7"] == ("EAST", "general")
    assert out.columns == hier.columns


def test_labels_use_broadcast_join(spark):
    hier, rules = frames(spark)
    out = h.classify_hierarchy(hier, rules, "segment", "sub_segment", "segment", "sub_segment", "ZZ9")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_path(spark):
    hier, _ = frames(spark)
    paths = {r.leaf_node: r.path for r in hier.select("leaf_node", h.hierarchy_path(["lvl_1", "lvl_2", "lvl_3"], "ZZ9").alias("path")).collect()}
    assert paths["1"] == ["all", "east", "retail"]
    assert paths["4444"] == ["all", "depot"]
    assert paths["6"] == ["misc"]
    assert paths["7"] == ["all", "east"]


def test_segment_leaves_pad_like_zfill(spark):
    hier, rules = frames(spark)
    labelled = h.classify_hierarchy(hier, rules, "segment", "sub_segment", "segment", "sub_segment", "ZZ9")
    leaves = sorted(r.leaf_key for r in h.segment_leaves(labelled, "east", 2).collect())
    assert leaves == ["-12", "01", "07", "22", "333"]
    wide = {r.leaf_key for r in h.segment_leaves(labelled, "EAST", 8).collect()}
    assert "-0000012" in wide and "00000001" in wide
    assert h.segment_leaves(labelled, "nothing", 4).count() == 0


def test_filter_by_leaves(spark):
    hier, rules = frames(spark)
    labelled = h.classify_hierarchy(hier, rules, "segment", "sub_segment", "segment", "sub_segment", "ZZ9")
    facts = spark.createDataFrame([("1",), ("1",), ("#",), (None,), ("6",)], "pc string")
    kept = h.filter_by_leaves(facts, "pc", h.segment_leaves(labelled, "east", 1))
    assert sorted(r.pc for r in kept.collect()) == ["1", "1"]


def test_labels_without_broadcast_match(spark):
    hier, rules = frames(spark)
    args = (hier, rules, "segment", "sub_segment", "segment", "sub_segment", "ZZ9")
    small = sorted(h.classify_hierarchy(*args).collect(), key=lambda r: r.leaf_node)
    big = sorted(h.classify_hierarchy(*args, broadcast_max_rows=0).collect(), key=lambda r: r.leaf_node)
    assert small == big


def test_unreadable_lineage_never_applies(spark):
    hier, rules = frames(spark)
    bad = spark.createDataFrame([(9, "BAD", "bad", "ALL", "not a list")], rules.schema)
    out = h.classify_hierarchy(hier, rules.unionByName(bad), "segment", "sub_segment", "segment", "sub_segment", "ZZ9")
    assert "BAD" not in {r.segment for r in out.collect()}


def test_salted_join_keeps_every_row(spark):
    from ledgerline.functions.joins import heavy_keys, salted_join

    left = spark.createDataFrame([("h", i) for i in range(200)] + [(f"k{i}", i) for i in range(20)] + [(None, 1)], "k string, v int")
    right = spark.createDataFrame([("h", "H"), ("k1", "K1")], "rk string, label string")
    assert heavy_keys(left, "k", 8) == ["h"]
    for how in ("left", "inner", "left_semi"):
        plain = sorted(left.join(right, left["k"] == right["rk"], how).collect(), key=str)
        salted = sorted(salted_join(left, right, "k", "rk", how, 8).collect(), key=str)
        assert plain == salted
