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
-- First cart addition per user and local day, per 10-second window.
, adds AS (
    SELECT seq, ts_ms, TRY_CAST(after['user_id'] AS BIGINT) AS user_id
    FROM ch WHERE table_name = 'cart_info' AND (
        (op IN ('c', 'i') AND TRY_CAST(after['sku_num'] AS INTEGER) IS NOT NULL)
        OR (op = 'u' AND TRY_CAST(after['sku_num'] AS INTEGER) > TRY_CAST(before['sku_num'] AS INTEGER)))
), f AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, CAST(epoch_ms(ts_ms + 28800000) AS DATE) ORDER BY ts_ms, seq) AS rn
        FROM adds WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)
    WHERE rn = 1
)
SELECT strftime(epoch_ms(ts_ms - (ts_ms % 10000) + 28800000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(ts_ms - (ts_ms % 10000) + 10000 + 28800000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(epoch_ms(ts_ms - (ts_ms % 10000) + 28800000), '%Y-%m-%d') AS cur_date,
       count(*) AS cart_add_uu_ct
FROM f GROUP BY 1, 2, 3
