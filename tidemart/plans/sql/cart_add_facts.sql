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
-- Cart additions: inserts add their quantity, updates only an increase.
, c AS (
    SELECT seq, ts_ms, op, TRY_CAST(after['id'] AS BIGINT) AS id, TRY_CAST(after['user_id'] AS BIGINT) AS user_id,
           TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id,
           TRY_CAST(after['sku_num'] AS INTEGER) AS n_new, TRY_CAST(before['sku_num'] AS INTEGER) AS n_old
    FROM ch WHERE table_name = 'cart_info'
)
SELECT seq, id, user_id, sku_id,
       CASE WHEN op IN ('c', 'i') THEN n_new WHEN op = 'u' AND n_new > n_old THEN n_new - n_old END AS sku_num,
       ts_ms
FROM c
WHERE (op IN ('c', 'i') AND n_new IS NOT NULL) OR (op = 'u' AND n_new > n_old)
