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

, p AS (
    SELECT log_id, mid, is_new, j->>'$.common.uid' AS uid, j->>'$.page.page_id' AS page_id,
           j->>'$.page.last_page_id' AS last_page_id, ts
    FROM fixed WHERE ((j->'$.start') IS NULL OR json_type(j->'$.start') = 'NULL') AND ts IS NOT NULL
)
-- First home and first product-detail view of the day per device, per 10-second window.
, firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mid, page_id, CAST(epoch_ms(ts + 28800000) AS DATE) ORDER BY ts, log_id) AS rn
        FROM p WHERE page_id IN ('home', 'good_detail') AND mid IS NOT NULL)
    WHERE rn = 1
)
SELECT strftime(epoch_ms(ts - (ts % 10000) + 28800000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(ts - (ts % 10000) + 10000 + 28800000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(epoch_ms(ts - (ts % 10000) + 28800000), '%Y-%m-%d') AS cur_date,
       count(*) FILTER (WHERE page_id = 'home') AS home_uv_ct,
       count(*) FILTER (WHERE page_id = 'good_detail') AS good_detail_uv_ct
FROM firsts GROUP BY 1, 2, 3
