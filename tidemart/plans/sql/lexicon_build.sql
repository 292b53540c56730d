-- Distinct words of the .txt word lists.
WITH f AS (
    SELECT regexp_replace(content, '^\x{FEFF}', '') AS body FROM lexicon_files
    WHERE path LIKE '%.txt' AND content IS NOT NULL
), p AS (
    SELECT unnest(regexp_split_to_array(body, '\r\n|\n|\r|,')) AS w FROM f
)
SELECT DISTINCT trim(w, E' \t\n\r\x0B\x0C') AS word FROM p WHERE trim(w, E' \t\n\r\x0B\x0C') <> ''
