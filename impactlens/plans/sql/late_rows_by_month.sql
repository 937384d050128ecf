-- Rows retrieved over 30 days after creation, per source and creation month.
WITH rows AS (
  SELECT 'submissions' AS source, year, month, retrieved_on - TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) AS delay FROM submissions
  WHERE year IS NOT NULL AND month IS NOT NULL AND retrieved_on IS NOT NULL AND (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?'))
  UNION ALL
  SELECT 'comments', year, month, retrieved_on - TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) FROM comments
  WHERE year IS NOT NULL AND month IS NOT NULL AND retrieved_on IS NOT NULL AND (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?'))
)
SELECT source, year, month, count(*) AS rows, count(*) FILTER (WHERE delay > 2592000) AS late_rows,
       max(delay) AS max_delay
FROM rows WHERE delay IS NOT NULL GROUP BY ALL
