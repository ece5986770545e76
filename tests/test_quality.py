"""Rule semantics, quarantine, summary and fingerprint on small built rows."""

import pytest
from pyspark.sql import functions as F

RULE_COLS = (
    "dq_id string, rule_id string, pipeline_name string, table_name string, col_name string, col_desc string, "
    "rule_type string, rule_name string, rule_val string, is_active string, remediate_flg string, quarantine_flg string, "
    "email string, email_address string, is_custom string, custom_query string, layer string, env string, process_name string"
)


def rule(dq, rid, table, col, name, val, active="TRUE"):
    return (dq, rid, None, table, col, None, None, name, val, active, None, None, None, None, None, None, None, None, None)


@pytest.fixture
def rules(spark):
    rows = [
        rule("1", "r1", "t", "id", "invalid_primary_column", None),
        rule("1", "r2", "t", "qty", "data_check", "Is Between 1 and 10"),
        rule("1", "r3", "t", "amount", "data_check", "< 0"),
        rule("1", "r4", "t", "amount", "length_check", "> 5"),
        rule("1", "r5", "t", "amount", "data_check", "> 100", active="true"),
        rule("2", "a", "t", "id", "invalid_primary_column", None),
        rule("2", "b", "u", "id", "invalid_primary_column", None),
        rule("3", "x", "t", "id", "invalid_primary_column", None),
        rule("3", "x", "t", "qty", "invalid_primary_column", None),
        rule("4", "c", "t", "qty", "data_check", "Is Between -0.5 and 2.75"),
        rule("5", "e", "t", "cur", "data_check", "= 'X'"),
    ]
    return spark.createDataFrame(rows, RULE_COLS)


@pytest.fixture
def lines(spark):
    rows = [
        (1, 1, 1, 5.0),
        (2, 1, 1, 5.0),
        (3, 2, 10, 0.0),
        (4, 3, None, None),
        (5, None, 5, 1.0),
        (6, 4, 11, -1.0),
        (7, 4, 11, -1.0),
    ]
    return spark.createDataFrame(rows, "seq int, id int, qty int, amount double")


def test_fingerprint_text_forms(spark):
    # Made-up values covering integer, decimal scale, date and timestamp text forms.
    df = spark.sql(
        "SELECT 7 AS i, CAST(12.5 AS DECIMAL(18,2)) AS d, DATE '2024-01-02' AS dt, "
        "TIMESTAMP_NTZ '2024-01-02 03:04:05.120' AS ts, TIMESTAMP_NTZ '2024-01-02 03:04:05' AS ts0"
    )
    text = df.select(F.concat(*[F.col(c).cast("string") for c in df.columns]).alias("t")).first().t
    assert text == "712.502024-01-022024-01-02 03:04:05.122024-01-02 03:04:05"
