"""DuckDB SQL stating what the jobs return, over the same tables registered as
views under their names. The tests run each job and its SQL and compare the
results as multisets; each constant is named for what it computes.
"""

from __future__ import annotations

LINE_COLUMNS = (
    "doc_num, item_num, fiscal_yr_period, fisc_yr, accntng_prd, company_code, profit_center, gl_account, "
    "customer_id, material, sales_qty, net_sales, cost_of_sales, gross_profit, currency, posting_date, changed_on, line_text"
)
ALL_LINE_COLUMNS = LINE_COLUMNS + ", day, hr, pipeline_name, source_file"
CHANGE_COLUMNS = (
    "doc_num, item_num, fiscal_yr_period, profit_center, customer_id, net_sales, gross_profit, extract_run_id, "
    "_change_type, _commit_version, _commit_timestamp"
)

# Failure flags of the active, known rules of rule set 1 over the landed lines.
_RULE_FLAGS = """
  coalesce(doc_num IS NULL, false) AS f11,
  coalesce(customer_id IS NULL, false) AS f12,
  coalesce(sales_qty < 1 OR sales_qty > 5000, false) AS f13,
  coalesce(net_sales < 0, false) AS f14,
  coalesce(accntng_prd < 1 OR accntng_prd > 12, false) AS f15,
  coalesce(currency NOT IN ('USD', 'CAD'), false) AS f16,
  coalesce(profit_center = '#', false) AS f17
"""
_FLAGGED_LINES = f"SELECT *, {_RULE_FLAGS} FROM copa_landing"
_ANY_FLAG = "(f11 OR f12 OR f13 OR f14 OR f15 OR f16 OR f17)"

RULE_SET_CHECKS_SQL = """
SELECT rule_id, col_name, rule_name, rule_val,
  CASE WHEN rule_name = 'invalid_primary_column' THEN '`' || col_name || '` IS NULL'
       WHEN starts_with(rule_val, 'Is Between') THEN '`' || col_name || '` < ' || string_split(rule_val, ' ')[-3]
            || ' OR `' || col_name || '` > ' || string_split(rule_val, ' ')[-1]
       ELSE '`' || col_name || '` ' || rule_val END AS "check"
FROM dq_rules
WHERE dq_id = '1' AND is_active = 'TRUE' AND rule_name IN ('invalid_primary_column', 'data_check')
"""

VALID_LINES_SQL = f"SELECT {ALL_LINE_COLUMNS} FROM ({_FLAGGED_LINES}) WHERE NOT {_ANY_FLAG}"

QUALITY_SUMMARY_SQL = f"""
WITH f AS ({_FLAGGED_LINES}),
inv AS (SELECT count(*) AS n FROM f WHERE {_ANY_FLAG}),
val AS (SELECT count(*) AS n FROM (SELECT DISTINCT {LINE_COLUMNS} FROM f WHERE NOT {_ANY_FLAG}))
SELECT CAST(val.n + inv.n AS BIGINT) AS total_record_count, CAST(inv.n AS BIGINT) AS failed_record_count,
  CASE WHEN val.n + inv.n = 0 THEN NULL ELSE inv.n * 100.0 / (val.n + inv.n) END AS failure_percentage
FROM val, inv
"""

FAILURES_BY_CHECK_SQL = f"""
WITH f AS ({_FLAGGED_LINES})
SELECT checks, CAST(n AS BIGINT) AS count FROM (
  SELECT '`doc_num` IS NULL' AS checks, count_if(f11) AS n FROM f UNION ALL
  SELECT '`customer_id` IS NULL', count_if(f12) FROM f UNION ALL
  SELECT '`sales_qty` < 1 OR `sales_qty` > 5000', count_if(f13) FROM f UNION ALL
  SELECT '`net_sales` < 0', count_if(f14) FROM f UNION ALL
  SELECT '`accntng_prd` < 1 OR `accntng_prd` > 12', count_if(f15) FROM f UNION ALL
  SELECT '`currency` NOT IN (''USD'', ''CAD'')', count_if(f16) FROM f UNION ALL
  SELECT '`profit_center` = ''#''', count_if(f17) FROM f
) WHERE n > 0
"""

RULE_SCORECARD_SQL = f"""
WITH f AS ({_FLAGGED_LINES}), t AS (SELECT count(*) AS total FROM f)
SELECT rule_id, col_name, "check", CAST(n AS BIGINT) AS failed_rows, n * 1.0 / total AS failed_share FROM (
  SELECT '11' AS rule_id, 'doc_num' AS col_name, '`doc_num` IS NULL' AS "check", count_if(f11) AS n FROM f UNION ALL
  SELECT '12', 'customer_id', '`customer_id` IS NULL', count_if(f12) FROM f UNION ALL
  SELECT '13', 'sales_qty', '`sales_qty` < 1 OR `sales_qty` > 5000', count_if(f13) FROM f UNION ALL
  SELECT '14', 'net_sales', '`net_sales` < 0', count_if(f14) FROM f UNION ALL
  SELECT '15', 'accntng_prd', '`accntng_prd` < 1 OR `accntng_prd` > 12', count_if(f15) FROM f UNION ALL
  SELECT '16', 'currency', '`currency` NOT IN (''USD'', ''CAD'')', count_if(f16) FROM f UNION ALL
  SELECT '17', 'profit_center', '`profit_center` = ''#''', count_if(f17) FROM f
), t
"""

SILVER_RUN_FAILURE_RATES_SQL = """
SELECT id, source_table, start_time,
  CAST(json_extract(details, '$.total_record_count') AS DOUBLE)::BIGINT AS total_record_count,
  CAST(json_extract(details, '$.failed_record_count') AS DOUBLE)::BIGINT AS failed_record_count,
  CASE WHEN CAST(json_extract(details, '$.total_record_count') AS DOUBLE)::BIGINT = 0 THEN NULL
       ELSE CAST(json_extract(details, '$.failed_record_count') AS DOUBLE)::BIGINT * 100.0
            / CAST(json_extract(details, '$.total_record_count') AS DOUBLE)::BIGINT END AS failure_percentage
FROM audit_log WHERE lower(layer) = 'silver' AND details IS NOT NULL
"""

DISTINCT_BUSINESS_LINES_SQL = f"""
SELECT {ALL_LINE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {LINE_COLUMNS}
    ORDER BY day DESC, hr DESC, pipeline_name DESC, source_file DESC) AS rn FROM copa_landing
) WHERE rn = 1
"""

DUPLICATES_PER_DAY_SQL = f"""
SELECT day, CAST(sum(n) AS BIGINT) AS input_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT day, {LINE_COLUMNS}, count(*) AS n FROM copa_landing GROUP BY ALL) GROUP BY day
"""

MAX_REQUEST_ID_SQL = "SELECT max(request_id) AS max_value FROM bex_feed"
MAX_BEX_LOAD_DATE_SQL = "SELECT strftime(max(src_load_dt), '%Y-%m-%d') AS max_load_date FROM bex_feed"
CUSTOMER_VALIDITY_MARKS_SQL = """
SELECT max(effective_date) AS max_effective_date,
  max(CASE WHEN expiration_date <> DATE '9999-12-31' THEN expiration_date END) AS max_expiration_date
FROM customer_versions
"""
TYPED_MARKS_SQL = """
SELECT 'copa_landing' AS table_name, 'changed_on' AS column_name, strftime(max(changed_on), '%Y-%m-%d') AS mark FROM copa_landing
UNION ALL
SELECT 'bex_feed', 'request_id', CAST(max(request_id) AS VARCHAR) FROM bex_feed
"""
LATEST_FISCAL_PERIOD_SQL = """
SELECT CAST(max(fisc_yr * 100 + accntng_prd) AS INTEGER) AS latest_period FROM copa_landing
WHERE fisc_yr IS NOT NULL AND accntng_prd IS NOT NULL AND changed_on IS NOT NULL
"""
FISCAL_LOOKBACK_MARK_SQL = """
WITH s AS (SELECT CAST(source_delta_op AS INTEGER) AS sp FROM pipeline_config WHERE id = 201),
l AS (SELECT CAST(max(fisc_yr * 100 + accntng_prd) AS INTEGER) AS lp FROM copa_landing
      WHERE fisc_yr IS NOT NULL AND accntng_prd IS NOT NULL AND changed_on IS NOT NULL),
p AS (SELECT CASE WHEN sp % 100 = 1 THEN (sp // 100 - 1) * 100 + 12 ELSE sp - 1 END AS prev FROM s)
SELECT s.sp AS stored_period, l.lp AS latest_period,
  CASE WHEN s.sp IS NOT NULL AND s.sp < l.lp
       THEN (SELECT CAST(max(changed_on) AS DATE) FROM copa_landing, p WHERE fisc_yr * 100 + accntng_prd = p.prev)
       ELSE (SELECT CAST(max(changed_on) AS DATE) FROM copa_landing) END AS mark
FROM s, l
"""
LATEST_COMMIT_VERSION_SQL = "SELECT max(_commit_version) AS latest_version FROM fact_changes"

LATEST_FINISHED_AUDIT_SQL = """
SELECT id, source_table, process_name, layer, start_time, execution_status, source_table_count, target_table_count FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, process_name, layer ORDER BY start_time DESC, id DESC) AS rn
  FROM audit_log WHERE execution_status IS NOT NULL AND lower(execution_status) <> 'started'
) WHERE rn = 1
"""

STAGE_DURATIONS_SQL = """
SELECT process_name, lower(layer) AS layer, CAST(count(*) AS BIGINT) AS runs,
  CAST(coalesce(sum(TRY_CAST(trim(target_table_count) AS BIGINT)), 0) AS BIGINT) AS rows_written,
  CAST(sum(TRY_CAST(trim(copy_duration_secs) AS BIGINT)) AS BIGINT) AS copy_seconds
FROM audit_log WHERE lower(execution_status) = 'succeeded' GROUP BY process_name, lower(layer)
"""

FAILED_RUNS_SQL = """
SELECT process_name, source_table, layer, CAST(count(*) AS BIGINT) AS failures, max(start_time) AS last_failure,
  arg_max(error_message, (start_time, id)) AS last_error
FROM audit_log WHERE lower(execution_status) = 'failed' GROUP BY process_name, source_table, layer
"""

_LATEST_PROCESS_AUDIT = """
latest AS (
  SELECT source_table, layer, TRY_CAST(trim(source_table_count) AS BIGINT) AS src, TRY_CAST(trim(target_table_count) AS BIGINT) AS tgt
  FROM (SELECT *, row_number() OVER (PARTITION BY source_table, layer ORDER BY start_time DESC, id DESC) AS rn
        FROM audit_log WHERE process_name = 'FIN_ACTUALS_DELTA' AND execution_status IS NOT NULL
          AND lower(execution_status) <> 'started' AND layer IN ('landing', 'bronze', 'silver')) WHERE rn = 1
),
ds AS (SELECT * FROM pipeline_config WHERE process_name = 'FIN_ACTUALS_DELTA' AND interface_active = 'Y'),
counts AS (
  SELECT ds.landing_target_file_nm AS dataset,
    CASE WHEN la.source_table IS NULL THEN 0 ELSE la.src END AS source_count,
    CASE WHEN la.source_table IS NULL THEN 0 ELSE la.tgt END AS landing_count,
    CASE WHEN br.source_table IS NULL THEN 0 ELSE br.tgt END AS bronze_count,
    CASE WHEN si.source_table IS NULL THEN 0 ELSE si.tgt END AS silver_count,
    (la.source_table IS NULL OR br.source_table IS NULL OR si.source_table IS NULL) AS audit_missing
  FROM ds
  LEFT JOIN latest la ON la.source_table = ds.source_table_name AND la.layer = 'landing'
  LEFT JOIN latest br ON br.source_table = ds.source_table_name AND br.layer = 'bronze'
  LEFT JOIN latest si ON si.source_table = ds.bronze_table_name AND si.layer = 'silver'
)
"""
_STATUS = """CASE WHEN source_count IS NULL OR landing_count IS NULL OR bronze_count IS NULL OR silver_count IS NULL THEN 'incomplete'
       WHEN source_count = landing_count AND landing_count = bronze_count AND bronze_count = silver_count THEN 'success'
       ELSE 'failed' END"""

LAYER_COUNTS_SQL = f"WITH {_LATEST_PROCESS_AUDIT} SELECT * FROM counts"
LAYER_RECONCILIATION_SQL = f"""WITH {_LATEST_PROCESS_AUDIT}
SELECT dataset, '2025-01-01 00:00:00' AS date_time, source_count, landing_count, bronze_count, silver_count, audit_missing,
  {_STATUS} AS status FROM counts"""
RECONCILIATION_REPORT_SQL = f"""WITH {_LATEST_PROCESS_AUDIT}
SELECT dataset, '2025-01-01 00:00:00' AS date_time, source_count, landing_count, bronze_count, silver_count,
  CASE WHEN source_count IS NULL OR landing_count IS NULL OR bronze_count IS NULL OR silver_count IS NULL THEN 'incomplete'
       WHEN source_count = landing_count AND landing_count = bronze_count AND bronze_count = silver_count THEN 'overall success'
       ELSE 'overall failed' END AS status FROM counts"""
RECONCILIATION_HISTORY_SQL = f"""WITH {_LATEST_PROCESS_AUDIT}
SELECT dataset, '2025-01-01 00:00:00' AS date_time, {_STATUS} AS status, CAST(NULL AS VARCHAR) AS note FROM counts
UNION ALL
SELECT dataset, '2025-02-01 00:00:00', {_STATUS}, 'rerun' FROM counts"""

ACTIVE_MASTER_DATASETS_SQL = """
SELECT id, landing_target_file_nm, source_table_name, bronze_table_name, silver_table_name, landing_target_full_path,
  gold_table_name, is_gold_enable FROM pipeline_config WHERE process_name = 'FIN_MASTER_DATA' AND interface_active = 'Y'
"""

CUSTOMER_KEY_RECON_SQL = """
SELECT 'CUSTOMER' AS silver_key, s.n AS silver_count, 'CUSTOMER' AS gold_key, g.n AS gold_count, s.n = g.n AS matched
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT cust_id, obj_vrs, expiration_date FROM customer_versions)) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT cust_id, obj_vrs, expiration_date FROM customer_versions
       WHERE curr_flg IS NOT NULL AND curr_flg <> 'NA')) g
"""

LINE_COUNT_RECON_SQL = f"""
SELECT 'COPA_LINES' AS silver_key, s.n AS silver_count, 'COPA_LINES' AS gold_key, g.n AS gold_count, s.n = g.n AS matched
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM copa_landing) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT {LINE_COLUMNS} FROM copa_landing)) g
"""

_CURRENT_LINES = """
current_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period
      ORDER BY changed_on DESC NULLS LAST, source_file DESC NULLS LAST, net_sales DESC NULLS LAST, gross_profit DESC NULLS LAST,
        fisc_yr DESC NULLS LAST, company_code DESC NULLS LAST, profit_center DESC NULLS LAST) AS rn
    FROM copa_landing WHERE doc_num IS NOT NULL AND item_num IS NOT NULL AND fiscal_yr_period IS NOT NULL) WHERE rn = 1
)
"""

REPORTING_AGGREGATE_SQL = f"""WITH {_CURRENT_LINES}
SELECT fisc_yr, company_code, profit_center, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales,
  CAST(sum(gross_profit) AS DECIMAL(28,2)) AS gross_profit, CAST(count(*) AS BIGINT) AS line_count
FROM current_lines GROUP BY fisc_yr, company_code, profit_center
"""

MEASURE_SUM_RECON_SQL = f"""WITH {_CURRENT_LINES}
SELECT measure, detail_sum, aggregate_sum, detail_sum = aggregate_sum AS matched FROM (
  SELECT 'GROSS_PROFIT' AS measure, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS detail_sum,
         CAST(sum(gross_profit) AS DECIMAL(38,2)) AS aggregate_sum FROM current_lines WHERE fisc_yr IN (2022, 2023, 2024)
  UNION ALL
  SELECT 'NET_SALES', CAST(sum(net_sales) AS DECIMAL(38,2)), CAST(sum(net_sales) AS DECIMAL(38,2))
  FROM current_lines WHERE fisc_yr IN (2022, 2023, 2024))
"""

_COMBINED_FEEDS = """
raw AS (
  SELECT doc_num, item_num, fiscal_yr_period, net_sales AS net_sales_raw, gross_profit AS gross_profit_raw,
    customer_id AS customer_raw, src_load_dt_raw FROM (
    SELECT *, CAST(max(day) OVER (PARTITION BY doc_num, item_num, fiscal_yr_period) AS DATE) AS src_load_dt_raw,
      row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period ORDER BY changed_on DESC NULLS LAST,
        source_file DESC NULLS LAST, net_sales DESC NULLS LAST, gross_profit DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM copa_landing WHERE doc_num IS NOT NULL AND item_num IS NOT NULL AND fiscal_yr_period IS NOT NULL) WHERE rn = 1
),
bex_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period
    ORDER BY src_load_dt DESC NULLS LAST, request_id DESC NULLS LAST, net_sales DESC NULLS LAST, gross_profit DESC NULLS LAST) AS rn
  FROM bex_feed WHERE doc_num IS NOT NULL AND item_num IS NOT NULL AND fiscal_yr_period IS NOT NULL
),
bex AS (SELECT doc_num, item_num, fiscal_yr_period, net_sales AS net_sales_bex, gross_profit AS gross_profit_bex,
  src_load_dt AS src_load_dt_bex, customer_id AS customer_bex FROM bex_ranked WHERE rn = 1),
fact AS (
  SELECT coalesce(r.doc_num, b.doc_num) AS doc_num, coalesce(r.item_num, b.item_num) AS item_num,
    coalesce(r.fiscal_yr_period, b.fiscal_yr_period) AS fiscal_yr_period, net_sales_raw, gross_profit_raw, src_load_dt_raw,
    net_sales_bex, gross_profit_bex, src_load_dt_bex, CASE WHEN r.doc_num IS NOT NULL THEN customer_raw ELSE customer_bex END AS customer_id
  FROM raw r FULL OUTER JOIN bex b USING (doc_num, item_num, fiscal_yr_period)
)
"""

COMBINED_FEEDS_SQL = f"""WITH {_COMBINED_FEEDS}
SELECT doc_num, item_num, fiscal_yr_period, net_sales_raw, gross_profit_raw, src_load_dt_raw, net_sales_bex,
  gross_profit_bex, src_load_dt_bex FROM fact
"""

GOLD_FACT_SQL = f"""WITH {_COMBINED_FEEDS},
cur AS (SELECT cust_id, max(obj_vrs) AS v FROM customer_versions WHERE curr_flg = 'Y' GROUP BY cust_id)
SELECT doc_num, item_num, fiscal_yr_period, net_sales_raw, gross_profit_raw, src_load_dt_raw, net_sales_bex,
  gross_profit_bex, src_load_dt_bex, customer_id, CAST(cur.v AS INTEGER) AS cust_current_vrs
FROM fact LEFT JOIN cur ON cur.cust_id = fact.customer_id
"""

BEX_FEED_RECON_SQL = f"""WITH {_COMBINED_FEEDS}
SELECT 'SRC_BEX_DATA' AS silver_key, s.n AS silver_count, 'SRC_BEX_DATA' AS gold_key, g.n AS gold_count, s.n = g.n AS matched
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT doc_num, item_num, fiscal_yr_period FROM bex_feed)) s,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT doc_num, item_num, fiscal_yr_period FROM fact
       WHERE src_load_dt_bex IS NOT NULL)) g
"""

UPSERTED_LINES_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY side, doc_num, item_num, fiscal_yr_period
    ORDER BY changed_on DESC NULLS LAST, source_file DESC NULLS LAST, net_sales DESC NULLS LAST, gross_profit DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN day < '2024-01-01' THEN 't' ELSE 's' END AS side FROM copa_landing)
  WHERE doc_num IS NOT NULL AND item_num IS NOT NULL AND fiscal_yr_period IS NOT NULL
),
t AS (SELECT * FROM latest WHERE side = 't' AND rn = 1),
s AS (SELECT * FROM latest WHERE side = 's' AND rn = 1)
SELECT doc_num, item_num, fiscal_yr_period, net_sales, gross_profit, changed_on, source_file FROM s
UNION ALL
SELECT doc_num, item_num, fiscal_yr_period, net_sales, gross_profit, changed_on, source_file FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.doc_num = t.doc_num AND s.item_num = t.item_num AND s.fiscal_yr_period = t.fiscal_yr_period)
"""

UNMATCHED_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS row_count FROM copa_landing
WHERE customer_id IS NOT NULL AND customer_id <> '#' AND customer_id NOT IN (SELECT cust_id FROM customer_versions WHERE cust_id IS NOT NULL)
GROUP BY customer_id
"""

SURROGATE_KEYS_SQL = """
WITH dim AS (SELECT DISTINCT * FROM customer_versions),
lines AS (SELECT row_number() OVER () AS _rid, doc_num, item_num, fiscal_yr_period, customer_id, posting_date FROM copa_landing),
hit AS (
  SELECT l._rid, max(d.obj_vrs) AS v FROM lines l JOIN dim d
    ON d.cust_id = l.customer_id AND d.effective_date <= l.posting_date AND l.posting_date <= d.expiration_date
  GROUP BY l._rid
)
SELECT doc_num, item_num, fiscal_yr_period, customer_id, posting_date,
  CASE WHEN hit.v IS NULL THEN '#' ELSE customer_id END AS cust_key, CAST(coalesce(hit.v, 1) AS INTEGER) AS cust_obj_vrs
FROM lines LEFT JOIN hit USING (_rid)
"""

LATE_LINES_BY_PERIOD_SQL = """
SELECT fiscal_yr_period, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count_if(CAST(day AS DATE) > last_day(make_date(fisc_yr, accntng_prd, 1))) AS BIGINT) AS late_rows,
  count_if(CAST(day AS DATE) > last_day(make_date(fisc_yr, accntng_prd, 1))) * 1.0 / count(*) AS late_share
FROM copa_landing GROUP BY fiscal_yr_period
"""

CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_versions WHERE curr_flg IS DISTINCT FROM 'NA'),
k AS (
  SELECT *, lag(struct_pack(cust_name, cust_sgmt_id, cust_chain_id, parnt_id, country)) OVER w AS prev
  FROM v WINDOW w AS (PARTITION BY cust_id ORDER BY obj_vrs)
),
kept AS (SELECT * FROM k WHERE prev IS NULL
  OR prev IS DISTINCT FROM struct_pack(cust_name, cust_sgmt_id, cust_chain_id, parnt_id, country))
SELECT cust_id, obj_vrs, cust_name, cust_sgmt_id, cust_chain_id, parnt_id, country, effective_date,
  coalesce(CAST(lead(effective_date) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS expiration_date,
  CASE WHEN lead(effective_date) OVER w IS NULL THEN 'Y' ELSE 'N' END AS curr_flg
FROM kept WINDOW w AS (PARTITION BY cust_id ORDER BY obj_vrs)
"""

VALIDITY_OVERLAPS_SQL = """
WITH v AS (SELECT DISTINCT cust_id, obj_vrs, effective_date, expiration_date FROM customer_versions
  WHERE effective_date IS NOT NULL AND expiration_date IS NOT NULL AND effective_date <= expiration_date)
SELECT DISTINCT a.cust_id, a.obj_vrs AS obj_vrs_a, b.obj_vrs AS obj_vrs_b FROM v a JOIN v b
  ON a.cust_id = b.cust_id AND a.obj_vrs < b.obj_vrs AND a.effective_date <= b.expiration_date AND b.effective_date <= a.expiration_date
"""

_LAST_CHANGES = """
last_changes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period
      ORDER BY _commit_version DESC, CASE _change_type WHEN 'delete' THEN 2 WHEN 'update_postimage' THEN 1 ELSE 0 END DESC) AS rn
    FROM fact_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete') AND _commit_version <= {ceiling}) WHERE rn = 1
    AND _change_type <> 'delete'
)
"""
CURRENT_FACT_STATE_SQL = "WITH " + _LAST_CHANGES.format(ceiling=2**62) + """
SELECT doc_num, item_num, fiscal_yr_period, profit_center, customer_id, net_sales, gross_profit, extract_run_id FROM last_changes
"""

SNAPSHOT_DIFF_SQL = (
    "WITH "
    + _LAST_CHANGES.format(ceiling=30).replace("last_changes AS", "old AS")
    + ", "
    + _LAST_CHANGES.format(ceiling=50).replace("last_changes AS", "new AS")
    + """
SELECT doc_num, item_num, fiscal_yr_period, profit_center, customer_id, net_sales, gross_profit, extract_run_id,
  _change_type, CAST(51 AS BIGINT) AS _commit_version FROM (
  SELECT n.doc_num, n.item_num, n.fiscal_yr_period, n.profit_center, n.customer_id, n.net_sales, n.gross_profit, n.extract_run_id,
    'insert' AS _change_type FROM new n ANTI JOIN old o USING (doc_num, item_num, fiscal_yr_period)
  UNION ALL
  SELECT o.doc_num, o.item_num, o.fiscal_yr_period, o.profit_center, o.customer_id, o.net_sales, o.gross_profit, o.extract_run_id,
    'delete' FROM old o ANTI JOIN new n USING (doc_num, item_num, fiscal_yr_period)
  UNION ALL
  SELECT o.doc_num, o.item_num, o.fiscal_yr_period, o.profit_center, o.customer_id, o.net_sales, o.gross_profit, o.extract_run_id,
    'update_preimage' FROM old o JOIN new n USING (doc_num, item_num, fiscal_yr_period)
    WHERE (o.profit_center, o.customer_id, o.net_sales, o.gross_profit, o.extract_run_id)
      IS DISTINCT FROM (n.profit_center, n.customer_id, n.net_sales, n.gross_profit, n.extract_run_id)
  UNION ALL
  SELECT n.doc_num, n.item_num, n.fiscal_yr_period, n.profit_center, n.customer_id, n.net_sales, n.gross_profit, n.extract_run_id,
    'update_postimage' FROM old o JOIN new n USING (doc_num, item_num, fiscal_yr_period)
    WHERE (o.profit_center, o.customer_id, o.net_sales, o.gross_profit, o.extract_run_id)
      IS DISTINCT FROM (n.profit_center, n.customer_id, n.net_sales, n.gross_profit, n.extract_run_id)
)
"""
)

CHANGES_PER_VERSION_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS commit_time,
  CAST(count_if(_change_type = 'insert') AS BIGINT) AS inserts,
  CAST(count_if(_change_type = 'update_postimage') AS BIGINT) AS updates,
  CAST(count_if(_change_type = 'delete') AS BIGINT) AS deletes
FROM (SELECT DISTINCT ON (_change_type, _commit_version, doc_num, item_num) * FROM fact_changes) GROUP BY _commit_version
"""

CHANGES_AFTER_VERSION_SQL = f"SELECT {CHANGE_COLUMNS} FROM fact_changes WHERE _commit_version > 40"
ROWS_OF_EXTRACT_RUN_SQL = f"SELECT {CHANGE_COLUMNS} FROM fact_changes WHERE extract_run_id = 'xr-000130'"
ROW_COUNT_OF_EXTRACT_RUN_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM fact_changes WHERE extract_run_id = 'xr-000130'"
SOURCE_ROWS_OF_GOLD_RUN_SQL = """
SELECT CAST(count(*) AS BIGINT) AS source_row_count FROM fact_changes
WHERE extract_run_id IN (SELECT extract_run_id FROM fact_changes WHERE _commit_version > 40 AND extract_run_id IS NOT NULL)
"""
CHANGES_WITH_CONTEXT_SQL = f"""
SELECT {CHANGE_COLUMNS}, c.business_unit, c.segment_name, c.source_system_name
FROM fact_changes, (SELECT * FROM pipeline_config WHERE id = 201) c
"""
GOLD_STAGE_ROWS_SQL = f"""
SELECT {CHANGE_COLUMNS}, c.business_unit, c.segment_name, c.source_system_name
FROM fact_changes, (SELECT * FROM pipeline_config WHERE id = 201) c
WHERE c.gold_last_updated_cdc_vers IS NULL OR _commit_version > c.gold_last_updated_cdc_vers
"""

LINES_WITH_RUN_IDS_SQL = f"SELECT {ALL_LINE_COLUMNS}, 'job-3' AS job_id, 'run-3' AS run_id FROM copa_landing"
BRONZE_ROUTE_COLUMNS_SQL = f"SELECT {LINE_COLUMNS}, source_file FROM copa_landing"
BUSINESS_COLUMNS_SQL = f"SELECT {LINE_COLUMNS} FROM copa_landing"
ALL_LINES_SQL = f"SELECT {ALL_LINE_COLUMNS} FROM copa_landing"
PERSONA_COLUMNS_SQL = (
    "SELECT doc_num, item_num, fiscal_yr_period, company_code, profit_center, customer_id, net_sales, gross_profit FROM copa_landing"
)
INCREMENTAL_LINES_SQL = f"""
SELECT {ALL_LINE_COLUMNS} FROM copa_landing WHERE changed_on >= TIMESTAMP '2024-06-01 00:00:00' AND company_code <> 'C999'
"""
EXTRACTED_LINES_SQL = f"""
SELECT {LINE_COLUMNS} FROM copa_landing, (SELECT source_delta_val FROM pipeline_config WHERE id = 201) c
WHERE changed_on >= CAST(CAST(c.source_delta_val AS DATE) AS TIMESTAMP) AND company_code <> 'C999'
"""
SALES_LINES_SQL = "SELECT doc_num, item_num, fiscal_yr_period, net_sales FROM copa_landing WHERE net_sales IS NOT NULL"
LANDING_TOTALS_SQL = """
SELECT day, company_code, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM copa_landing GROUP BY day, company_code
"""
LINES_FROM_2024_SQL = f"SELECT {ALL_LINE_COLUMNS} FROM copa_landing WHERE day >= '2024-01-01'"
ALL_CHANGES_SQL = f"SELECT {CHANGE_COLUMNS} FROM fact_changes"

CONFIG_WITH_SAVED_MARK_SQL = """
SELECT id, CASE WHEN id = 201 THEN '2024-12-31' ELSE source_delta_val END AS source_delta_val FROM pipeline_config
"""
REFRESHED_MARKS_SQL = """
SELECT id, CASE
  WHEN id = 201 THEN (SELECT strftime(max(changed_on), '%Y-%m-%d') FROM copa_landing)
  WHEN id = 301 THEN (SELECT CAST(max(request_id) AS VARCHAR) FROM bex_feed)
  WHEN id = 101 THEN (SELECT strftime(max(changed_on), '%Y-%m-%d') FROM customer_versions)
  ELSE source_delta_val END AS source_delta_val FROM pipeline_config
"""
UPSERTED_CONFIG_SQL = """
SELECT id, process_name, source_table_name, CASE WHEN id IN (201, 301) THEN '2099-01-01' ELSE source_delta_val END AS source_delta_val,
  interface_active FROM pipeline_config
UNION ALL
SELECT 9001, process_name, source_table_name, source_delta_val, interface_active FROM pipeline_config WHERE id = 101
"""
CONFIG_TABLE_SQL = "SELECT id, process_name, source_table_name, interface_active, gold_last_updated_cdc_vers FROM pipeline_config"
ACTIVE_RULES_OF_SET_SQL = "SELECT dq_id, rule_id, col_name, rule_name, rule_val FROM dq_rules WHERE dq_id = '1' AND is_active = 'TRUE'"
BEX_AUDIT_TWICE_SQL = """
SELECT id, process_name, layer, execution_status, target_table_count FROM audit_log WHERE process_name = 'FIN_ACTUALS_BEX'
UNION ALL
SELECT id, process_name, layer, execution_status, target_table_count FROM audit_log WHERE process_name = 'FIN_ACTUALS_BEX'
"""
CENTER_RULES_SQL = "SELECT id, segment, sub_segment, parent_node, lineage FROM center_rules"

USD_LINES_BY_COMPANY_SQL = """
SELECT company_code, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM copa_landing WHERE currency = 'USD' GROUP BY company_code
"""
KEPT_LINES_BY_CURRENCY_SQL = """
SELECT currency, CAST(count(*) AS BIGINT) AS row_count FROM copa_landing
WHERE line_text IS NULL OR line_text <> 'a;b' GROUP BY currency
"""
FY2024_LINES_BY_COMPANY_SQL = """
SELECT fisc_yr, company_code, CAST(count(*) AS BIGINT) AS row_count FROM copa_landing WHERE fisc_yr = 2024 GROUP BY fisc_yr, company_code
"""
QUERY_PAIRS_SQL = """
SELECT 1 AS pair, 'LANDING' AS silver_key, (SELECT CAST(count(*) AS BIGINT) FROM copa_landing) AS silver_count,
  'DOCS' AS gold_key, (SELECT CAST(count(DISTINCT doc_num) AS BIGINT) FROM copa_landing) AS gold_count
UNION ALL
SELECT 2, 'CHANGES', (SELECT CAST(count(*) AS BIGINT) FROM fact_changes),
  'POSTIMAGES', (SELECT CAST(count(*) AS BIGINT) FROM fact_changes WHERE _change_type = 'update_postimage')
"""

QUARANTINE_BY_DAY_SQL = f"""
WITH f AS ({_FLAGGED_LINES}),
totals AS (SELECT day, count(*) AS day_rows FROM f GROUP BY day),
fails AS (
  SELECT day, '`doc_num` IS NULL' AS checks, count_if(f11) AS n FROM f GROUP BY day UNION ALL
  SELECT day, '`customer_id` IS NULL', count_if(f12) FROM f GROUP BY day UNION ALL
  SELECT day, '`sales_qty` < 1 OR `sales_qty` > 5000', count_if(f13) FROM f GROUP BY day UNION ALL
  SELECT day, '`net_sales` < 0', count_if(f14) FROM f GROUP BY day UNION ALL
  SELECT day, '`accntng_prd` < 1 OR `accntng_prd` > 12', count_if(f15) FROM f GROUP BY day UNION ALL
  SELECT day, '`currency` NOT IN (''USD'', ''CAD'')', count_if(f16) FROM f GROUP BY day UNION ALL
  SELECT day, '`profit_center` = ''#''', count_if(f17) FROM f GROUP BY day
)
SELECT fails.day, checks, CAST(n AS BIGINT) AS failed_rows, CAST(day_rows AS BIGINT) AS day_rows, n * 1.0 / day_rows AS failed_share
FROM fails JOIN totals ON fails.day IS NOT DISTINCT FROM totals.day WHERE n > 0
"""

FEED_AMOUNT_GAPS_SQL = f"""WITH {_COMBINED_FEEDS}
SELECT doc_num, item_num, fiscal_yr_period, net_sales_raw, net_sales_bex, net_sales_raw - net_sales_bex AS net_sales_gap,
  gross_profit_raw, gross_profit_bex, gross_profit_raw - gross_profit_bex AS gross_profit_gap
FROM fact WHERE src_load_dt_raw IS NOT NULL AND src_load_dt_bex IS NOT NULL
  AND (net_sales_raw IS DISTINCT FROM net_sales_bex OR gross_profit_raw IS DISTINCT FROM gross_profit_bex)
"""

SILVER_FRESHNESS_SQL = """
WITH ok AS (
  SELECT source_table, lower(layer) AS layer, max(try_strptime(trim(start_time), '%Y-%m-%d %H:%M:%S')) AS ts
  FROM audit_log WHERE lower(execution_status) = 'succeeded' GROUP BY ALL
)
SELECT c.id, c.landing_target_file_nm AS dataset, c.process_name, l.ts AS last_landing, s.ts AS last_silver,
  (epoch(l.ts) - epoch(s.ts)) / 3600.0 AS lag_hours, (s.ts IS NULL OR s.ts < l.ts) AS stale
FROM pipeline_config c
LEFT JOIN ok l ON l.source_table = c.source_table_name AND l.layer = 'landing'
LEFT JOIN ok s ON s.source_table = c.bronze_table_name AND s.layer = 'silver'
WHERE c.interface_active = 'Y' AND c.bronze_table_name IS NOT NULL
"""

REDELIVERED_LINES_SQL = f"""
WITH per_file AS (SELECT {LINE_COLUMNS}, day, source_file, count(*) AS n FROM copa_landing GROUP BY ALL),
marked AS (SELECT *, row_number() OVER (PARTITION BY {LINE_COLUMNS} ORDER BY day, source_file) = 1 AS first FROM per_file)
SELECT day, source_file, CAST(sum(n) AS BIGINT) AS lines, CAST(coalesce(sum(CASE WHEN NOT first THEN n END), 0) AS BIGINT) AS redelivered_lines
FROM marked GROUP BY day, source_file
"""

RESTATED_PERIODS_SQL = """
WITH keyed AS (
  SELECT *, coalesce(CAST(day AS DATE) > last_day(make_date(fisc_yr, accntng_prd, 1)), false) AS late
  FROM copa_landing WHERE doc_num IS NOT NULL AND item_num IS NOT NULL AND fiscal_yr_period IS NOT NULL
), now_state AS (
  SELECT doc_num, item_num, fiscal_yr_period, net_sales FROM keyed
  QUALIFY row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period
    ORDER BY changed_on DESC NULLS LAST, source_file DESC NULLS LAST, net_sales DESC NULLS LAST) = 1
), then_state AS (
  SELECT doc_num, item_num, fiscal_yr_period, net_sales, true AS known FROM keyed WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period
    ORDER BY changed_on DESC NULLS LAST, source_file DESC NULLS LAST, net_sales DESC NULLS LAST) = 1
)
SELECT n.fiscal_yr_period, count(t.known) AS closing_lines, count(*) AS current_lines,
  count(*) FILTER (t.known IS NULL) AS added_lines,
  count(*) FILTER (t.known AND t.net_sales IS DISTINCT FROM n.net_sales) AS changed_lines,
  CAST(coalesce(sum(t.net_sales), 0) AS DECIMAL(28,2)) AS closing_net_sales,
  CAST(coalesce(sum(n.net_sales), 0) AS DECIMAL(28,2)) AS current_net_sales,
  CAST(coalesce(sum(n.net_sales), 0) - coalesce(sum(t.net_sales), 0) AS DECIMAL(29,2)) AS restatement
FROM now_state n LEFT JOIN then_state t USING (doc_num, item_num, fiscal_yr_period) GROUP BY n.fiscal_yr_period
"""

LOAD_RUNS_SQL = """
WITH latest AS (
  SELECT orchestrator_run_id AS run, control_table_id AS ds, lower(layer) AS layer, upper(execution_status) AS status,
    TRY_CAST(trim(source_table_count) AS BIGINT) AS src, TRY_CAST(trim(target_table_count) AS BIGINT) AS tgt
  FROM audit_log WHERE orchestrator_run_id IS NOT NULL AND lower(layer) IN ('landing', 'bronze', 'silver', 'gold')
  QUALIFY row_number() OVER (PARTITION BY orchestrator_run_id, control_table_id, lower(layer) ORDER BY start_time DESC, id DESC) = 1
), runs AS (
  SELECT run, ds, max(src) FILTER (layer = 'landing') AS s, max(tgt) FILTER (layer = 'landing') AS l, max(tgt) FILTER (layer = 'bronze') AS b,
    max(tgt) FILTER (layer = 'silver') AS v, max(tgt) FILTER (layer = 'gold') AS g,
    max(list_position(['landing', 'bronze', 'silver', 'gold'], layer)) AS reached
  FROM latest GROUP BY run, ds
)
SELECT r.run AS orchestrator_run_id, r.ds AS control_table_id, s AS source_rows, l AS landing_rows, b AS bronze_rows, v AS silver_rows,
  g AS gold_rows, x.layer AS last_layer, x.status AS last_status,
  CASE WHEN s <> l THEN 'landing' WHEN l <> b THEN 'bronze' WHEN b <> v THEN 'silver' WHEN v <> g THEN 'gold' END AS first_gap
FROM runs r JOIN latest x ON x.run = r.run AND x.ds = r.ds AND x.layer = ['landing', 'bronze', 'silver', 'gold'][r.reached]
"""

GOLD_TOTALS_SQL = """
WITH decided AS (
  SELECT *, row_number() OVER (PARTITION BY doc_num, item_num, fiscal_yr_period ORDER BY _commit_version DESC,
    CASE _change_type WHEN 'delete' THEN 2 WHEN 'update_postimage' THEN 1 ELSE 0 END DESC) AS place
  FROM fact_changes WHERE _change_type <> 'update_preimage')
SELECT fiscal_yr_period, profit_center, count(*) AS line_count,
  sum(net_sales)::DECIMAL(28,2) AS net_sales, sum(gross_profit)::DECIMAL(28,2) AS gross_profit
FROM decided WHERE place = 1 AND _change_type <> 'delete' GROUP BY 1, 2
"""

MEMBERS_WITH_FACTS_SQL = """
WITH facts AS (SELECT coalesce(customer_id, '#') AS cust_id, count(*) AS n FROM copa_landing GROUP BY 1),
members AS (SELECT DISTINCT cust_id FROM customer_versions)
SELECT coalesce(m.cust_id, f.cust_id) AS cust_id, m.cust_id IS NULL AS placeholder, coalesce(f.n, 0) AS fact_rows
FROM members m FULL JOIN facts f ON m.cust_id = f.cust_id
"""

_TIDIED_COLUMNS = LINE_COLUMNS.replace("currency", "upper(trim(currency)) AS currency")
RELEASED_LINES_SQL = f"""
WITH flagged AS ({_FLAGGED_LINES}),
tidied AS (SELECT {_TIDIED_COLUMNS} FROM flagged
  WHERE {_ANY_FLAG} AND NOT (f11 OR f12 OR f13 OR f14 OR f15 OR f17) AND coalesce(upper(trim(currency)) IN ('USD', 'CAD'), true)),
silver AS (SELECT {LINE_COLUMNS} FROM flagged WHERE NOT {_ANY_FLAG})
SELECT {LINE_COLUMNS}, sum(n)::BIGINT AS released_rows
FROM (SELECT *, 1 AS n, 0 AS held FROM tidied UNION ALL SELECT *, 0, 1 FROM silver)
GROUP BY {LINE_COLUMNS} HAVING sum(held) = 0
"""

ORACLE_SQL: dict[str, str] = {
    "maintain_gold_totals": GOLD_TOTALS_SQL,
    "load_facts_with_new_members": MEMBERS_WITH_FACTS_SQL,
    "release_quarantine": RELEASED_LINES_SQL,
    "restated_periods": RESTATED_PERIODS_SQL,
    "trace_load_runs": LOAD_RUNS_SQL,
    "dq_select_rules": RULE_SET_CHECKS_SQL,
    "dq_valid_rows": VALID_LINES_SQL,
    "dq_summary": QUALITY_SUMMARY_SQL,
    "dq_failures_by_check": FAILURES_BY_CHECK_SQL,
    "dq_rule_scorecard": RULE_SCORECARD_SQL,
    "dq_trend_by_run": SILVER_RUN_FAILURE_RATES_SQL,
    "dedup_business_rows": DISTINCT_BUSINESS_LINES_SQL,
    "dedup_counts_by_run": DUPLICATES_PER_DAY_SQL,
    "watermark_max": MAX_REQUEST_ID_SQL,
    "watermark_load_date": MAX_BEX_LOAD_DATE_SQL,
    "watermark_validity": CUSTOMER_VALIDITY_MARKS_SQL,
    "watermark_typed": TYPED_MARKS_SQL,
    "latest_fiscal_period": LATEST_FISCAL_PERIOD_SQL,
    "watermark_fiscal_lookback": FISCAL_LOOKBACK_MARK_SQL,
    "latest_version": LATEST_COMMIT_VERSION_SQL,
    "latest_audit": LATEST_FINISHED_AUDIT_SQL,
    "stage_durations": STAGE_DURATIONS_SQL,
    "failed_runs_report": FAILED_RUNS_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "recon_report": RECONCILIATION_REPORT_SQL,
    "recon_history": RECONCILIATION_HISTORY_SQL,
    "active_datasets": ACTIVE_MASTER_DATASETS_SQL,
    "recon_dimension_keys": CUSTOMER_KEY_RECON_SQL,
    "recon_row_count": LINE_COUNT_RECON_SQL,
    "reporting_aggregate": REPORTING_AGGREGATE_SQL,
    "recon_measure_sum": MEASURE_SUM_RECON_SQL,
    "combine_feeds": COMBINED_FEEDS_SQL,
    "gold_fact_build": GOLD_FACT_SQL,
    "recon_fact_feed": BEX_FEED_RECON_SQL,
    "upsert": UPSERTED_LINES_SQL,
    "unmatched_dimension_keys": UNMATCHED_CUSTOMERS_SQL,
    "lookup_surrogate_keys": SURROGATE_KEYS_SQL,
    "late_rows_by_period": LATE_LINES_BY_PERIOD_SQL,
    "scd2_merge": CUSTOMER_HISTORY_SQL,
    "dimension_validity_overlaps": VALIDITY_OVERLAPS_SQL,
    "apply_changes": CURRENT_FACT_STATE_SQL,
    "diff_snapshots": SNAPSHOT_DIFF_SQL,
    "change_feed_net_effect": CHANGES_PER_VERSION_SQL,
    "read_changes": CHANGES_AFTER_VERSION_SQL,
    "rows_of_run": ROWS_OF_EXTRACT_RUN_SQL,
    "run_row_count": ROW_COUNT_OF_EXTRACT_RUN_SQL,
    "source_rows_of_run": SOURCE_ROWS_OF_GOLD_RUN_SQL,
    "stamp_business_context": CHANGES_WITH_CONTEXT_SQL,
    "stamp_provenance": LINES_WITH_RUN_IDS_SQL,
    "drop_technical_columns": BRONZE_ROUTE_COLUMNS_SQL,
    "business_columns": BUSINESS_COLUMNS_SQL,
    "persona_view": PERSONA_COLUMNS_SQL,
    "incremental_filter": INCREMENTAL_LINES_SQL,
    "map_columns": ALL_LINES_SQL,
    "read_table_increment": LINES_FROM_2024_SQL,
    "drain_stream": ALL_CHANGES_SQL,
    "update_by_key": CONFIG_WITH_SAVED_MARK_SQL,
    "watermark_refresh": REFRESHED_MARKS_SQL,
    "run_sql_template": USD_LINES_BY_COMPANY_SQL,
    "standalone_sql_job": FY2024_LINES_BY_COMPANY_SQL,
    "recon_query_pair": QUERY_PAIRS_SQL,
    "quarantine_by_day": QUARANTINE_BY_DAY_SQL,
    "feed_amount_gaps": FEED_AMOUNT_GAPS_SQL,
    "silver_freshness": SILVER_FRESHNESS_SQL,
    "redelivered_lines_by_file": REDELIVERED_LINES_SQL,
}
