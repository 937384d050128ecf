-- Distinct calendar rows with problems, and their sorted issue names.
WITH rows AS (SELECT subreddit, year, month, day, count(*) AS copies FROM releases GROUP BY ALL),
act AS (
  SELECT subreddit, min(year * 12 + month) AS first_idx FROM (
    SELECT subreddit, year, month FROM submissions UNION ALL SELECT subreddit, year, month FROM comments
  ) WHERE subreddit IS NOT NULL GROUP BY ALL
), loose AS (SELECT DISTINCT lower(trim(subreddit)) AS k FROM act),
checked AS (
  SELECT r.subreddit, r.year, r.month, r.day, list_sort(list_filter([
    CASE WHEN a.first_idx IS NOT NULL AND r.year IS NOT NULL AND r.month IS NOT NULL
              AND r.year * 12 + r.month < a.first_idx THEN 'before_activity' END,
    CASE WHEN r.year IS NOT NULL AND r.month IS NOT NULL AND r.day IS NOT NULL
              AND try_strptime(r.year || '-' || r.month || '-' || r.day, '%Y-%m-%d') IS NULL THEN 'impossible_date' END,
    CASE WHEN a.subreddit IS NULL AND l.k IS NOT NULL THEN 'name_differs' END,
    CASE WHEN a.subreddit IS NULL THEN 'no_activity' END,
    CASE WHEN r.day > 10 THEN 'no_previous_month' END,
    CASE WHEN r.year IS NULL OR r.month IS NULL OR r.day IS NULL THEN 'null_date' END,
    CASE WHEN r.copies > 1 THEN 'repeated' END
  ], lambda x: x IS NOT NULL)) AS issues
  FROM rows r LEFT JOIN act a ON a.subreddit = r.subreddit LEFT JOIN loose l ON l.k = lower(trim(r.subreddit))
)
SELECT * FROM checked WHERE len(issues) > 0
