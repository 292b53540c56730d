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
-- Upsert-latest state of every business table.
, k AS (
    SELECT table_name, CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS row_id, ts_ms, seq, op, after,
           row_number() OVER (PARTITION BY table_name, CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END
                              ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM ch
)
SELECT table_name, row_id, ts_ms, seq, after AS row
FROM k WHERE rn = 1 AND op <> 'd' AND row_id IS NOT NULL
