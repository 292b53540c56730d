-- Signed corrections: every header change repeats the order's lines; all but the last repeat are taken back.
WITH topic AS (
    SELECT value, min(seq) AS seq FROM db_changes WHERE value IS NOT NULL GROUP BY value
), ev AS (
    SELECT seq, CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}' THEN value::JSON END AS j
    FROM topic
), ch AS (
    SELECT seq, j->>'$.source.table' AS table_name, j->>'$.op' AS op, TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN json_type(j->'$.after') = 'OBJECT' THEN CAST(j->'$.after' AS MAP(VARCHAR, VARCHAR)) END AS after
    FROM ev
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'$.op' IN ('r', 'c', 'u', 'd')
), det AS (
    SELECT TRY_CAST(after['id'] AS BIGINT) AS id, TRY_CAST(after['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id, ts_ms,
           CAST(TRY_CAST(after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,4)) AS split_original_amount,
           TRY_CAST(after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
           TRY_CAST(after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
           TRY_CAST(after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount
    FROM ch WHERE table_name = 'order_detail' AND op = 'c' AND TRY_CAST(after['id'] AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(after['id'] AS BIGINT) ORDER BY ts_ms DESC, seq DESC) = 1
), hdr AS (
    SELECT TRY_CAST(after['id'] AS BIGINT) AS order_id, ts_ms AS h_ts, seq AS h_seq
    FROM ch WHERE table_name = 'order_info' AND op <> 'd'
), v AS (
    SELECT d.*, row_number() OVER (PARTITION BY d.id ORDER BY h.h_ts, h.h_seq) AS version,
           count(*) OVER (PARTITION BY d.id) AS n
    FROM det d JOIN hdr h ON d.order_id = h.order_id
), s AS (
    SELECT v.*, 1 AS sign FROM v
    UNION ALL
    SELECT v.*, -1 AS sign FROM v WHERE version < n
)
SELECT id, CAST(version AS INTEGER) AS version, sign, sku_id, ts_ms,
       CAST(split_original_amount * sign AS DECIMAL(16,4)) AS split_original_amount,
       CAST(split_activity_amount * sign AS DECIMAL(16,2)) AS split_activity_amount,
       CAST(split_coupon_amount * sign AS DECIMAL(16,2)) AS split_coupon_amount,
       CAST(split_total_amount * sign AS DECIMAL(16,2)) AS split_total_amount
FROM s
