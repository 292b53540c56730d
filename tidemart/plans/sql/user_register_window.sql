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
-- Registrations per 10-second window (labels at UTC+8).
, r AS (SELECT ts_ms - (ts_ms % 10000) AS w FROM ch WHERE table_name = 'user_info' AND op = 'c' AND ts_ms IS NOT NULL)
SELECT strftime(epoch_ms(w + 28800000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(w + 10000 + 28800000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(epoch_ms(w + 28800000), '%Y-%m-%d') AS cur_date,
       count(*) AS register_ct
FROM r GROUP BY w
