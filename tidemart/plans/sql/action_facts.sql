WITH d AS (
    SELECT value, min(log_id) AS log_id FROM app_logs WHERE value IS NOT NULL GROUP BY value
), rec AS (
    SELECT log_id, value, value::JSON AS j FROM d
    WHERE json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}'
), r AS (
    SELECT log_id, value, j, j->>'$.common.mid' AS mid, TRY_CAST(j->>'$.ts' AS BIGINT) AS ts,
           j->>'$.common.is_new' AS is_new_raw
    FROM rec
), f AS (
    SELECT mid, CASE WHEN is_new_raw = '1' THEN CAST(epoch_ms(ts + 28800000) AS DATE)
                     ELSE CAST(epoch_ms(ts + 28800000) AS DATE) - 1 END AS stored
    FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, log_id) AS rn
          FROM r WHERE mid IS NOT NULL AND ts IS NOT NULL)
    WHERE rn = 1
), fixed AS (
    SELECT r.*, CASE WHEN r.is_new_raw = '1' AND f.stored IS NOT NULL
                      AND CAST(epoch_ms(r.ts + 28800000) AS DATE) <> f.stored THEN '0'
                     ELSE r.is_new_raw END AS is_new
    FROM r LEFT JOIN f USING (mid)
)
-- Action output of the log split, timed by the action.
, b AS (
    SELECT log_id, mid, j->>'$.page.page_id' AS page_id, j FROM fixed
    WHERE ((j->'$.start') IS NULL OR json_type(j->'$.start') = 'NULL') AND json_type(j->'$.actions') = 'ARRAY'
)
SELECT log_id, CAST(i AS INTEGER) AS idx, mid, page_id, e->>'$.action_id' AS action_id, e->>'$.item' AS item,
       e->>'$.item_type' AS item_type, TRY_CAST(e->>'$.ts' AS BIGINT) AS ts
FROM b, LATERAL (SELECT unnest(CAST(b.j->'$.actions' AS JSON[])) AS e,
                        unnest(range(CAST(json_array_length(b.j->'$.actions') AS BIGINT))) AS i)
