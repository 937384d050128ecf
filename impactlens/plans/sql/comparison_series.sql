-- Chart rows of the flagship comparison.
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
), rel AS (
  SELECT c.subreddit, count(*) AS pairs, count(p.num_comments) AS measured, sum(p.num_comments) AS s
  FROM calp c JOIN submissions p ON p.subreddit = c.subreddit AND p.year = c.year AND p.month = c.month
  GROUP BY c.subreddit
), prev AS (
  SELECT c.subreddit, count(*) AS pairs, count(p.num_comments) AS measured, sum(p.num_comments) AS s
  FROM calp c JOIN submissions p ON p.subreddit = c.subreddit AND p.year = c.previous_year AND p.month = c.previous_month
  GROUP BY c.subreddit
)
SELECT rel.subreddit, 'Before Release' AS label, CAST(prev.measured AS BIGINT) AS value FROM rel JOIN prev USING (subreddit)
UNION ALL
SELECT rel.subreddit, 'After Release', CAST(rel.measured AS BIGINT) FROM rel JOIN prev USING (subreddit)
