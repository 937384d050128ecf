-- Distinct authors per release, source and side.
WITH cal AS (
  SELECT DISTINCT subreddit, year, month, day FROM releases
), calp AS (
  SELECT subreddit, year, month, day,
    CAST(CASE WHEN day BETWEEN 1 AND 10 THEN
      CASE WHEN year IS NULL OR month IS NULL THEN NULL WHEN month = 1 THEN year - 1 ELSE year END
    ELSE -1 END AS INTEGER) AS previous_year,
    CAST(CASE WHEN day BETWEEN 1 AND 10 THEN
      CASE WHEN year IS NULL OR month IS NULL THEN NULL WHEN month = 1 THEN 12 ELSE month - 1 END
    ELSE -1 END AS INTEGER) AS previous_month
  FROM cal
), act AS (
  SELECT 'submissions' AS source, subreddit, author, year, month FROM submissions
  UNION ALL SELECT 'comments', subreddit, author, year, month FROM comments
), authored AS (
  SELECT * FROM act WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    AND author IS NOT NULL AND author <> '[deleted]'
)
SELECT c.subreddit, c.year, c.month, c.day, a.source,
  CASE WHEN a.year * 12 + a.month < c.year * 12 + c.month THEN 'before' ELSE 'after' END AS period,
  count(DISTINCT a.author) AS authors
FROM calp c JOIN authored a ON a.subreddit = c.subreddit
WHERE c.year IS NOT NULL AND c.month IS NOT NULL GROUP BY ALL
