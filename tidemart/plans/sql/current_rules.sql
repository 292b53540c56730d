WITH topic AS (
    SELECT value, min(seq) AS seq FROM rule_changes WHERE value IS NOT NULL GROUP BY value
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
-- Rules in force after folding the rule change log.
, e AS (
    SELECT CASE table_name WHEN 'table_process_dim' THEN 'dim' WHEN 'table_process_dwd' THEN 'dwd' END AS kind,
           op, ts_ms, seq, CASE WHEN op = 'd' THEN before ELSE after END AS img
    FROM ch WHERE table_name IN ('table_process_dim', 'table_process_dwd')
), k AS (
    SELECT kind, op, ts_ms, seq, img['source_table'] AS source_table,
           CASE WHEN kind = 'dwd' THEN img['source_type'] END AS source_type,
           img['sink_table'] AS sink_table, img['sink_columns'] AS sink_columns,
           CASE WHEN kind = 'dim' THEN img['sink_family'] END AS sink_family,
           CASE WHEN kind = 'dim' THEN img['sink_row_key'] END AS sink_row_key
    FROM e
), r AS (
    SELECT *, row_number() OVER (PARTITION BY kind, source_table, source_type ORDER BY ts_ms DESC, seq DESC) AS rn FROM k
)
SELECT kind, source_table, source_type, sink_table, sink_columns, sink_family, sink_row_key
FROM r WHERE rn = 1 AND op <> 'd'
