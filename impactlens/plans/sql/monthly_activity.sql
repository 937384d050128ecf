-- Monthly rows per release, source and side; the release month is 'after'.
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
  SELECT 'submissions' AS source, subreddit, year, month FROM submissions
  UNION ALL SELECT 'comments', subreddit, year, month FROM comments
), monthly AS (
  SELECT c.subreddit, c.year AS release_year, c.month AS release_month, c.day AS release_day,
         a.source,
         CASE WHEN a.year * 12 + a.month < c.year * 12 + c.month THEN 'before' ELSE 'after' END AS period,
         a.year, a.month, count(*) AS count
  FROM calp c JOIN act a ON a.subreddit = c.subreddit
  WHERE c.year IS NOT NULL AND c.month IS NOT NULL AND a.year IS NOT NULL AND a.month IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM monthly
