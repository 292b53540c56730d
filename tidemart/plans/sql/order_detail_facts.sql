WITH topic AS (
    SELECT value, min(seq) AS seq FROM db_changes WHERE value IS NOT NULL GROUP BY value
), ev AS (
    SELECT seq, CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}'
                     THEN value::JSON END AS j
    FROM topic
), ch AS (
    SELECT seq, j->>'$.source.db' AS db, j->>'$.source.table' AS table_name, j->>'$.op' AS op,
           TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           TRY_CAST(j->>'$.source.ts_ms' AS BIGINT) AS source_ts_ms,
           CASE WHEN json_type(j->'$.before') = 'OBJECT' THEN CAST(j->'$.before' AS MAP(VARCHAR, VARCHAR)) END AS before,
           CASE WHEN json_type(j->'$.after') = 'OBJECT' THEN CAST(j->'$.after' AS MAP(VARCHAR, VARCHAR)) END AS after
    FROM ev
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'$.op' IN ('r', 'c', 'u', 'd')
)
-- Order line facts.
, ins AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, TRY_CAST(after[CASE WHEN table_name IN ('order_detail_activity', 'order_detail_coupon') THEN 'order_detail_id' ELSE 'id' END] AS BIGINT)
                                 ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM ch WHERE op = 'c'
), od AS (SELECT * FROM ins WHERE table_name = 'order_detail' AND rn = 1),
oi AS (SELECT * FROM ins WHERE table_name = 'order_info' AND rn = 1),
oa AS (SELECT * FROM ins WHERE table_name = 'order_detail_activity' AND rn = 1),
oc AS (SELECT * FROM ins WHERE table_name = 'order_detail_coupon' AND rn = 1),
t AS (
    SELECT od.*, CASE WHEN regexp_full_match(trim(od.after['create_time']), '-?[0-9]+')
                      THEN epoch_ms(CAST(trim(od.after['create_time']) AS BIGINT))
                      ELSE try_strptime(trim(od.after['create_time']), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS ct
    FROM od
)
SELECT TRY_CAST(t.after['id'] AS BIGINT) AS id, TRY_CAST(t.after['order_id'] AS BIGINT) AS order_id,
       TRY_CAST(oi.after['user_id'] AS BIGINT) AS user_id, TRY_CAST(t.after['sku_id'] AS BIGINT) AS sku_id,
       t.after['sku_name'] AS sku_name, TRY_CAST(oi.after['province_id'] AS BIGINT) AS province_id,
       TRY_CAST(oa.after['activity_id'] AS BIGINT) AS activity_id,
       TRY_CAST(oa.after['activity_rule_id'] AS BIGINT) AS activity_rule_id,
       TRY_CAST(oc.after['coupon_id'] AS BIGINT) AS coupon_id,
       strftime(t.ct + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id, t.ct AS create_time,
       TRY_CAST(t.after['sku_num'] AS INTEGER) AS sku_num,
       CAST(TRY_CAST(t.after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(t.after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,4)) AS split_original_amount,
       TRY_CAST(t.after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(t.after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
       TRY_CAST(t.after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
       t.ts_ms
FROM t
JOIN oi ON TRY_CAST(oi.after['id'] AS BIGINT) = TRY_CAST(t.after['order_id'] AS BIGINT)
LEFT JOIN oa ON TRY_CAST(oa.after['order_detail_id'] AS BIGINT) = TRY_CAST(t.after['id'] AS BIGINT)
LEFT JOIN oc ON TRY_CAST(oc.after['order_detail_id'] AS BIGINT) = TRY_CAST(t.after['id'] AS BIGINT)
WHERE TRY_CAST(t.after['id'] AS BIGINT) IS NOT NULL
