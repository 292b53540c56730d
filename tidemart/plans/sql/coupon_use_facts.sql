WITH topic AS (
    SELECT 'db' AS src, value, min(seq) AS seq FROM db_changes WHERE value IS NOT NULL GROUP BY value
    UNION ALL
    SELECT 'dim' AS src, value, min(seq) AS seq FROM dim_changes WHERE value IS NOT NULL GROUP BY value
    UNION ALL
    SELECT 'rule' AS src, value, min(seq) AS seq FROM rule_changes WHERE value IS NOT NULL GROUP BY value
), ev AS (
    SELECT src, seq, CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}'
                          THEN value::JSON END AS j
    FROM topic
), ch AS (
    SELECT src, seq, j->>'$.source.table' AS table_name, j->>'$.op' AS op,
           TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN json_type(j->'$.before') = 'OBJECT' THEN CAST(j->'$.before' AS MAP(VARCHAR, VARCHAR)) END AS before,
           CASE WHEN json_type(j->'$.after') = 'OBJECT' THEN CAST(j->'$.after' AS MAP(VARCHAR, VARCHAR)) END AS after
    FROM ev
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'$.op' IN ('r', 'c', 'u', 'd')
), dic AS (
    SELECT dic_code, dic_name FROM (
        SELECT CASE WHEN op = 'd' THEN before['dic_code'] ELSE after['dic_code'] END AS dic_code, op,
               after['dic_name'] AS dic_name,
               row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before['dic_code'] ELSE after['dic_code'] END
                                  ORDER BY ts_ms DESC, seq DESC) AS rn
        FROM ch WHERE src = 'dim' AND table_name = 'base_dic')
    WHERE rn = 1 AND op <> 'd' AND dic_code IS NOT NULL
), ins AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, TRY_CAST(after[CASE WHEN table_name IN ('order_detail_activity', 'order_detail_coupon') THEN 'order_detail_id' ELSE 'id' END] AS BIGINT)
                                 ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM ch WHERE src = 'db' AND op = 'c'
      AND table_name IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
), det AS (
    SELECT TRY_CAST(od.after['id'] AS BIGINT) AS id, TRY_CAST(od.after['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(oi.after['user_id'] AS BIGINT) AS user_id, TRY_CAST(od.after['sku_id'] AS BIGINT) AS sku_id,
           od.after['sku_name'] AS sku_name, TRY_CAST(oi.after['province_id'] AS BIGINT) AS province_id,
           TRY_CAST(oa.after['activity_id'] AS BIGINT) AS activity_id,
           TRY_CAST(oa.after['activity_rule_id'] AS BIGINT) AS activity_rule_id,
           TRY_CAST(oc.after['coupon_id'] AS BIGINT) AS coupon_id,
           TRY_CAST(od.after['sku_num'] AS INTEGER) AS sku_num,
           CAST(TRY_CAST(od.after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(od.after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,4)) AS split_original_amount,
           TRY_CAST(od.after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
           TRY_CAST(od.after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
           TRY_CAST(od.after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
           od.ts_ms
    FROM (SELECT * FROM ins WHERE table_name = 'order_detail' AND rn = 1) od
    JOIN (SELECT * FROM ins WHERE table_name = 'order_info' AND rn = 1) oi
      ON TRY_CAST(oi.after['id'] AS BIGINT) = TRY_CAST(od.after['order_id'] AS BIGINT)
    LEFT JOIN (SELECT * FROM ins WHERE table_name = 'order_detail_activity' AND rn = 1) oa
      ON TRY_CAST(oa.after['order_detail_id'] AS BIGINT) = TRY_CAST(od.after['id'] AS BIGINT)
    LEFT JOIN (SELECT * FROM ins WHERE table_name = 'order_detail_coupon' AND rn = 1) oc
      ON TRY_CAST(oc.after['order_detail_id'] AS BIGINT) = TRY_CAST(od.after['id'] AS BIGINT)
    WHERE TRY_CAST(od.after['id'] AS BIGINT) IS NOT NULL
)
, rule_ev AS (
    SELECT op AS rop, ts_ms, seq, CASE WHEN op = 'd' THEN before ELSE after END AS img
    FROM ch WHERE src = 'rule' AND table_name = 'table_process_dwd'
), versions AS (
    SELECT * FROM (
        SELECT rop, img['source_table'] AS source_table,
               CASE img['source_type'] WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd' END AS op,
               img['sink_table'] AS sink_table, img['sink_columns'] AS sink_columns, ts_ms AS valid_from,
               lead(ts_ms) OVER (PARTITION BY img['source_table'], img['source_type'] ORDER BY ts_ms, seq) AS valid_to
        FROM rule_ev)
    WHERE rop <> 'd'
)
, routed AS (SELECT v.sink_table, c.seq, c.ts_ms,
       map_from_entries(list_filter(map_entries(CASE WHEN c.op = 'd' THEN c.before ELSE c.after END),
                                    lambda e: list_contains(string_split(v.sink_columns, ','), e.key))) AS data
FROM ch c JOIN versions v ON c.table_name = v.source_table AND c.op = v.op
 AND v.valid_from <= c.ts_ms AND (v.valid_to IS NULL OR c.ts_ms < v.valid_to)
WHERE c.src = 'db')
-- Coupons taken and used, typed.
SELECT sink_table, seq, TRY_CAST(data['id'] AS BIGINT) AS id, TRY_CAST(data['coupon_id'] AS BIGINT) AS coupon_id,
       TRY_CAST(data['user_id'] AS BIGINT) AS user_id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
       data['coupon_status'] AS coupon_status, CASE WHEN regexp_full_match(trim(data['get_time']), '-?[0-9]+') THEN epoch_ms(CAST(trim(data['get_time']) AS BIGINT)) ELSE try_strptime(trim(data['get_time']), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS get_time,
       CASE WHEN regexp_full_match(trim(data['using_time']), '-?[0-9]+') THEN epoch_ms(CAST(trim(data['using_time']) AS BIGINT)) ELSE try_strptime(trim(data['using_time']), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS using_time
FROM routed WHERE sink_table IN ('dwd_tool_coupon_get', 'dwd_tool_coupon_use')
