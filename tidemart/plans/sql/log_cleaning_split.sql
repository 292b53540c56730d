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
-- The five outputs of the log split.
, base AS (
    SELECT log_id, mid, j->>'$.common.uid' AS uid, is_new, j->>'$.page.page_id' AS page_id,
           j->>'$.page.last_page_id' AS last_page_id, j->>'$.page.item' AS item, j->>'$.page.item_type' AS item_type,
           ts, j, ((j->'$.start') IS NULL OR json_type(j->'$.start') = 'NULL') AS not_start,
           ((j->'$.err') IS NOT NULL AND json_type(j->'$.err') <> 'NULL') AS has_err
    FROM fixed
), disp AS (
    SELECT b.*, u.e, u.i FROM base b,
           LATERAL (SELECT unnest(CAST(b.j->'$.displays' AS JSON[])) AS e, unnest(range(CAST(json_array_length(b.j->'$.displays') AS BIGINT))) AS i) u
    WHERE b.not_start AND json_type(b.j->'$.displays') = 'ARRAY'
), act AS (
    SELECT b.*, u.e, u.i FROM base b,
           LATERAL (SELECT unnest(CAST(b.j->'$.actions' AS JSON[])) AS e, unnest(range(CAST(json_array_length(b.j->'$.actions') AS BIGINT))) AS i) u
    WHERE b.not_start AND json_type(b.j->'$.actions') = 'ARRAY'
)
SELECT 'err' AS kind, log_id, 0 AS idx, mid, uid, is_new, page_id, last_page_id, item, item_type, ts FROM base WHERE has_err
UNION ALL
SELECT 'start', log_id, 0, mid, uid, is_new, page_id, last_page_id, item, item_type, ts FROM base WHERE NOT not_start
UNION ALL
SELECT 'page', log_id, 0, mid, uid, is_new, page_id, last_page_id, item, item_type, ts FROM base WHERE not_start
UNION ALL
SELECT 'display', log_id, CAST(i AS INTEGER), mid, uid, is_new, page_id, last_page_id, e->>'$.item', e->>'$.item_type', ts FROM disp
UNION ALL
SELECT 'action', log_id, CAST(i AS INTEGER), mid, uid, is_new, page_id, last_page_id, e->>'$.item', e->>'$.item_type',
       TRY_CAST(e->>'$.ts' AS BIGINT) FROM act
