-- Release-month authors still active in the three months after.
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
), rel AS (SELECT * FROM calp WHERE year IS NOT NULL AND month IS NOT NULL),
active AS (
  SELECT DISTINCT r.subreddit, r.year, r.month, r.day, a.author
  FROM rel r JOIN authored a ON a.subreddit = r.subreddit AND a.year = r.year AND a.month = r.month
), kept AS (
  SELECT DISTINCT x.subreddit, x.year, x.month, x.day, x.author FROM active x JOIN authored a
    ON a.subreddit = x.subreddit AND a.author = x.author
    AND a.year * 12 + a.month BETWEEN x.year * 12 + x.month + 1 AND x.year * 12 + x.month + 3
), counts AS (
  SELECT r.subreddit, r.year, r.month, r.day,
    (SELECT count(*) FROM active x WHERE x.subreddit = r.subreddit AND x.year = r.year AND x.month = r.month AND x.day IS NOT DISTINCT FROM r.day) AS active,
    (SELECT count(*) FROM kept x WHERE x.subreddit = r.subreddit AND x.year = r.year AND x.month = r.month AND x.day IS NOT DISTINCT FROM r.day) AS retained
  FROM rel r
)
SELECT *, CASE WHEN active > 0 THEN retained / active END AS rate FROM counts
