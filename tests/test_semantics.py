"""Remaining semantic rules, each on rows the test builds."""

import datetime as dt
from ledgerline.operators import reconcile as r
from ledgerline.operators import watermarks as w
from ledgerline.operators.columns import business_column_names, business_columns, parse_column_list


def test_housekeeping_names_match_case_insensitively(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id int, Day string, SOURCE_FILE string")
    assert business_column_names(df, ["day", "source_file"]) == ["id"]
    assert business_columns(df, " day , Source_File ").columns == ["id"]
    assert parse_column_list(" a, b ,,c ") == ["a", "b", "c"]


def test_date_marks_are_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 5, 2),), (None,)], "d date")
    out = w.watermark_typed(df, "t", "d").first()
    assert out.mark == "2024-05-02"
    ts = spark.createDataFrame([(dt.datetime(2024, 5, 2, 23, 59, 59),)], "t timestamp_ntz")
    assert w.watermark_typed(ts, "t", "t").first().mark == "2024-05-02"


def test_distinct_key_counts_keep_null_parts(spark):
    rows = [("a", 1, "Y"), ("a", 1, "Y"), (None, 1, "N"), (None, 1, None), ("b", None, "NA")]
    df = spark.createDataFrame(rows, "k string, v int, curr_flg string")
    out = r.recon_dimension_keys(df, df, ["k", "v"], "D").first()
    assert (out.silver_count, out.gold_count, out.matched) == (3, 2, False)
