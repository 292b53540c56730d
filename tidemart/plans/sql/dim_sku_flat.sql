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

, fin AS (
    SELECT table_name, row_id, img FROM (
        SELECT table_name, op, CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS row_id, after AS img,
               row_number() OVER (PARTITION BY table_name, CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END
                                  ORDER BY ts_ms DESC, seq DESC) AS rn
        FROM ch WHERE src = 'dim')
    WHERE rn = 1 AND op <> 'd' AND row_id IS NOT NULL
), sku AS (
    SELECT TRY_CAST(img['id'] AS BIGINT) AS sku_id, img['sku_name'] AS sku_name,
           TRY_CAST(img['price'] AS DECIMAL(16,2)) AS price, TRY_CAST(img['spu_id'] AS BIGINT) AS spu_id,
           TRY_CAST(img['tm_id'] AS BIGINT) AS trademark_id, TRY_CAST(img['category3_id'] AS BIGINT) AS category3_id
    FROM fin WHERE table_name = 'sku_info'
), flat AS (
    SELECT s.sku_id, s.sku_name, s.price, s.spu_id, spu.img['spu_name'] AS spu_name, s.trademark_id,
           tm.img['tm_name'] AS trademark_name, s.category3_id, c3.img['name'] AS category3_name,
           TRY_CAST(c3.img['category2_id'] AS BIGINT) AS category2_id, c2.img['name'] AS category2_name,
           TRY_CAST(c2.img['category1_id'] AS BIGINT) AS category1_id, c1.img['name'] AS category1_name
    FROM sku s
    LEFT JOIN fin spu ON spu.table_name = 'spu_info' AND TRY_CAST(spu.row_id AS BIGINT) = s.spu_id
    LEFT JOIN fin tm ON tm.table_name = 'base_trademark' AND TRY_CAST(tm.row_id AS BIGINT) = s.trademark_id
    LEFT JOIN fin c3 ON c3.table_name = 'base_category3' AND TRY_CAST(c3.row_id AS BIGINT) = s.category3_id
    LEFT JOIN fin c2 ON c2.table_name = 'base_category2' AND TRY_CAST(c2.row_id AS BIGINT) = TRY_CAST(c3.img['category2_id'] AS BIGINT)
    LEFT JOIN fin c1 ON c1.table_name = 'base_category1' AND TRY_CAST(c1.row_id AS BIGINT) = TRY_CAST(c2.img['category1_id'] AS BIGINT)
    WHERE s.sku_id IS NOT NULL
)
-- Each live SKU with its SPU, trademark and three category levels.
SELECT * FROM flat
