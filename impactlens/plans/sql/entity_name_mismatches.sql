-- Calendar names matching activity only after trimming and lower-casing.
WITH names AS (
  SELECT DISTINCT 'releases' AS source, subreddit AS calendar_name FROM releases WHERE subreddit IS NOT NULL
  UNION SELECT DISTINCT 'title_payloads', subreddit FROM title_payloads WHERE subreddit IS NOT NULL
), activity AS (
  SELECT subreddit AS activity_name, count(*) AS activity_rows FROM (
    SELECT subreddit FROM submissions UNION ALL SELECT subreddit FROM comments
  ) WHERE subreddit IS NOT NULL GROUP BY ALL
)
SELECT n.source, n.calendar_name, a.activity_name, a.activity_rows
FROM names n JOIN activity a ON lower(trim(n.calendar_name)) = lower(trim(a.activity_name))
WHERE n.calendar_name <> a.activity_name
