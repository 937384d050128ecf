-- Observed and expected counts of every cell of the pooled table.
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
), rmt AS (
  SELECT c.subreddit, c.year, c.month, c.day, CAST(sum(p.num_comments) AS BIGINT) AS total
  FROM calp c LEFT JOIN submissions p ON p.subreddit = c.subreddit AND p.year = c.year AND p.month = c.month
  WHERE c.year IS NOT NULL AND c.month IS NOT NULL GROUP BY ALL
), own AS (
  SELECT c.subreddit, c.year, c.month, c.day, CAST(sum(p.num_comments) AS BIGINT) AS total
  FROM calp c LEFT JOIN submissions p ON p.subreddit = c.subreddit AND p.year = c.previous_year AND p.month = c.previous_month
  WHERE c.year IS NOT NULL AND c.month IS NOT NULL GROUP BY ALL
), pooled AS (
  SELECT r.subreddit, r.year, r.month, r.day, CAST(sum(x.num_comments) AS BIGINT) AS total
  FROM calp r LEFT JOIN (
    SELECT p.subreddit, p.year, p.month, p.num_comments FROM submissions p JOIN calp q
      ON p.year = q.previous_year AND p.month = q.previous_month
  ) x ON x.subreddit = r.subreddit AND x.year * 12 + x.month < r.year * 12 + r.month
  WHERE r.year IS NOT NULL AND r.month IS NOT NULL GROUP BY ALL
), cont AS (
  SELECT b.subreddit, b.year, b.month, b.day, b.total AS before, a.total AS after
  FROM pooled b JOIN rmt a ON a.subreddit = b.subreddit AND a.year = b.year AND a.month = b.month
    AND a.day IS NOT DISTINCT FROM b.day
  WHERE b.total IS NOT NULL AND a.total IS NOT NULL
), cells AS (
  SELECT subreddit, year, month, day, 'before' AS period, before AS observed FROM cont
  UNION ALL SELECT subreddit, year, month, day, 'after', after FROM cont
)
SELECT subreddit, year, month, day, period, observed,
  CASE WHEN (SELECT sum(observed) FROM cells) <> 0 THEN
    CAST(sum(observed) OVER (PARTITION BY period) AS DOUBLE)
    * sum(observed) OVER (PARTITION BY subreddit, year, month, day)
    / (SELECT sum(observed) FROM cells) END AS expected
FROM cells
