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
-- Per order: latest status and first time of each key status.
, o AS (
    SELECT TRY_CAST(CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS BIGINT) AS order_id,
           op, ts_ms, seq, after['order_status'] AS st,
           TRY_CAST(after['user_id'] AS BIGINT) AS user_id, TRY_CAST(after['province_id'] AS BIGINT) AS province_id,
           row_number() OVER (PARTITION BY TRY_CAST(CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS BIGINT)
                              ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM ch WHERE table_name = 'order_info'
)
SELECT order_id,
       max(CASE WHEN rn = 1 THEN user_id END) AS user_id,
       max(CASE WHEN rn = 1 THEN province_id END) AS province_id,
       max(CASE WHEN rn = 1 THEN st END) AS status,
       min(CASE WHEN op = 'c' THEN ts_ms END) AS created_ms,
       min(CASE WHEN st = '1002' THEN ts_ms END) AS paid_ms,
       min(CASE WHEN st = '1003' THEN ts_ms END) AS cancelled_ms,
       min(CASE WHEN st = '1004' THEN ts_ms END) AS finished_ms,
       min(CASE WHEN st = '1005' THEN ts_ms END) AS refund_requested_ms,
       min(CASE WHEN st = '1006' THEN ts_ms END) AS refunded_ms
FROM o WHERE order_id IS NOT NULL
GROUP BY order_id
