-- Lines per day bucket of their numeric ts (seconds below 1e10), or error_bucket.
WITH l AS (
    SELECT CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}'
                 AND json_type(value::JSON -> '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(value, '$.ts') AS DOUBLE) END AS ts
    FROM app_logs WHERE value IS NOT NULL
)
SELECT CASE WHEN ts IS NULL THEN 'error_bucket'
            ELSE strftime(epoch_ms(CAST(floor(CASE WHEN ts < 1e10 THEN ts * 1000 ELSE ts END) AS BIGINT) + 28800000), '%Y%m%d')
       END AS day,
       count(*) AS row_count
FROM l GROUP BY 1
