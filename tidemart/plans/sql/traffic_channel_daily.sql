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
-- Daily traffic per channel; uv counts each device's first page row of the local day.
, p AS (
    SELECT log_id, mid, is_new, j->>'$.common.vc' AS vc, j->>'$.common.ch' AS ch, j->>'$.common.ar' AS ar,
           j->>'$.page.last_page_id' AS last_page_id, TRY_CAST(j->>'$.page.during_time' AS BIGINT) AS during_time, ts
    FROM fixed
    WHERE ((j->'$.start') IS NULL OR json_type(j->'$.start') = 'NULL') AND ts IS NOT NULL
), u AS (
    SELECT p.*, CASE WHEN mid IS NOT NULL AND row_number() OVER (
                    PARTITION BY mid, CAST(epoch_ms(ts + 28800000) AS DATE) ORDER BY ts, log_id) = 1
                THEN 1 ELSE 0 END AS first_of_day,
           ts - ((ts + 28800000) % 86400000) AS ws
    FROM p
)
SELECT strftime(epoch_ms(ws + 28800000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(ws + 86400000 + 28800000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(epoch_ms(ws + 28800000), '%Y-%m-%d') AS cur_date,
       vc, ch, ar, is_new, sum(first_of_day) AS uv_ct,
       sum(CASE WHEN last_page_id IS NULL OR last_page_id = '' THEN 1 ELSE 0 END) AS sv_ct,
       count(*) AS pv_ct, sum(coalesce(during_time, 0)) AS dur_sum
FROM u GROUP BY ws, vc, ch, ar, is_new
