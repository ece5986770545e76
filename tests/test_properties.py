"""Properties over generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import modeling as m

line = st.tuples(
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.integers(-3, 15)),
    st.one_of(st.none(), st.sampled_from(["USD", "usd", " USD ", "CAD", "EUR"])),
)


version = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", None]), st.integers(0, 400))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(version, min_size=1, max_size=12))
def test_history_has_one_current_row_and_no_overlaps(spark, rows):
    base = dt.date(2020, 1, 1)
    data = [(k, i + 1, name, base + dt.timedelta(days=off)) for i, (k, name, off) in enumerate(sorted(rows, key=lambda r: (r[0], r[2])))]
    df = spark.createDataFrame(data, "cust_id string, obj_vrs int, cust_name string, effective_date date")
    df = df.withColumn("effective_date", F.date_add(F.lit(base), F.col("obj_vrs") * 10))
    out = m.scd2_merge(df, "cust_id", "obj_vrs", ["cust_name"])
    current = {r.cust_id: r.n for r in out.filter("curr_flg = 'Y'").groupBy("cust_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(current) == {k for k, _, _ in rows} and set(current.values()) == {1}
    assert m.validity_overlaps(out).count() == 0
