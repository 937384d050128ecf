-- Rows written per source, year and month.
SELECT 'submissions' AS source, year, month, count(*) AS rows FROM submissions GROUP BY ALL
UNION ALL SELECT 'comments', year, month, count(*) FROM comments GROUP BY ALL
