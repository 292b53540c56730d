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

, rv AS (
    SELECT TRY_CAST(img['id'] AS BIGINT) AS id, ts_ms, op, TRY_CAST(img['user_id'] AS BIGINT) AS user_id,
           img['nick_name'] AS nick_name, TRY_CAST(img['sku_id'] AS BIGINT) AS sku_id,
           TRY_CAST(img['spu_id'] AS BIGINT) AS spu_id, TRY_CAST(img['order_id'] AS BIGINT) AS order_id,
           img['appraise'] AS appraise, img['comment_txt'] AS comment_txt, CASE WHEN regexp_full_match(trim(img['create_time']), '-?[0-9]+') THEN epoch_ms(CAST(trim(img['create_time']) AS BIGINT)) ELSE try_strptime(trim(img['create_time']), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS create_time
    FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM ch
          WHERE src = 'db' AND table_name = 'comment_info')
), oi AS (
    SELECT TRY_CAST(img['id'] AS BIGINT) AS o_order_id, ts_ms AS info_ts_ms, img['order_status'] AS info_order_status,
           img['consignee'] AS info_consignee, TRY_CAST(img['province_id'] AS BIGINT) AS info_province_id,
           TRY_CAST(img['total_amount'] AS DECIMAL(16,2)) AS info_total_amount
    FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM ch
          WHERE src = 'db' AND table_name = 'order_info')
), wide AS (
    SELECT rv.id, rv.ts_ms, rv.op, rv.user_id, rv.nick_name, rv.sku_id, rv.spu_id, rv.order_id, rv.appraise,
           coalesce(dic.dic_name, 'N/A') AS dic_name, rv.comment_txt, rv.create_time, oi.info_ts_ms,
           oi.info_order_status, oi.info_consignee, oi.info_province_id, oi.info_total_amount,
           strftime(epoch_ms(rv.ts_ms + 28800000), '%Y%m%d') AS ds
    FROM rv LEFT JOIN dic ON dic.dic_code = rv.appraise
    JOIN oi ON rv.order_id = oi.o_order_id AND abs(rv.ts_ms - oi.info_ts_ms) <= 60000
)
-- One wide review per (order_id, ts_ms): smallest info_ts_ms, ties by the larger order status.
SELECT order_id, ts_ms, id, user_id, comment_txt, info_consignee, info_ts_ms, ds FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY info_ts_ms, info_order_status DESC) AS rn FROM wide)
WHERE rn = 1
