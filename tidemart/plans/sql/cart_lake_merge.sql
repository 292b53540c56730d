WITH topic AS (
    SELECT 'db' AS src, value, min(seq) AS seq FROM db_changes WHERE value IS NOT NULL GROUP BY value
    UNION ALL
    SELECT 'dim' AS src, value, min(seq) AS seq FROM dim_changes WHERE value IS NOT NULL GROUP BY value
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
-- Cart lake rows: per cart and day, each column's latest non-null value.
, v AS (
    SELECT TRY_CAST(after['id'] AS BIGINT) AS id, strftime(epoch_ms(ts_ms + 28800000), '%Y%m%d') AS ds, ts_ms, seq,
           coalesce(TRY_CAST(after['is_ordered'] AS INTEGER), 0) AS is_ordered,
           coalesce(TRY_CAST(after['sku_num'] AS INTEGER), 0) AS sku_num,
           CASE WHEN regexp_full_match(trim(after['create_time']), '-?[0-9]+') THEN epoch_ms(CAST(trim(after['create_time']) AS BIGINT)) ELSE try_strptime(trim(after['create_time']), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS create_time, TRY_CAST(after['user_id'] AS BIGINT) AS user_id,
           TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id, after['sku_name'] AS sku_name,
           CASE WHEN regexp_full_match(trim(after['operate_time']), '-?[0-9]+') THEN epoch_ms(CAST(trim(after['operate_time']) AS BIGINT)) ELSE try_strptime(trim(after['operate_time']), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS operate_time,
           row_number() OVER (PARTITION BY TRY_CAST(after['id'] AS BIGINT), strftime(epoch_ms(ts_ms + 28800000), '%Y%m%d')
                              ORDER BY ts_ms, seq) AS pos
    FROM ch WHERE src = 'db' AND table_name = 'cart_info' AND op IN ('c', 'u') AND TRY_CAST(after['id'] AS BIGINT) IS NOT NULL
)
SELECT id, ds, arg_max(ts_ms, pos) AS ts_ms,
       arg_max(is_ordered, pos) FILTER (WHERE is_ordered IS NOT NULL) AS is_ordered,
       arg_max(sku_num, pos) FILTER (WHERE sku_num IS NOT NULL) AS sku_num,
       arg_max(create_time, pos) FILTER (WHERE create_time IS NOT NULL) AS create_time,
       arg_max(user_id, pos) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       arg_max(sku_id, pos) FILTER (WHERE sku_id IS NOT NULL) AS sku_id,
       arg_max(sku_name, pos) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
       arg_max(operate_time, pos) FILTER (WHERE operate_time IS NOT NULL) AS operate_time
FROM v GROUP BY 1, 2
