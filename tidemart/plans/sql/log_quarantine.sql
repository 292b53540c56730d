-- App log lines that are not one JSON object.
SELECT log_id, value
FROM app_logs
WHERE value IS NOT NULL
  AND NOT (json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}')
