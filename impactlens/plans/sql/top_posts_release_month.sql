-- The ten most commented posts of each release month.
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
), cand AS (
  SELECT c.subreddit, c.year, c.month, c.day, p.id, max(p.num_comments) AS num_comments
  FROM calp c JOIN submissions p ON p.subreddit = c.subreddit AND p.year = c.year AND p.month = c.month
  WHERE p.id IS NOT NULL GROUP BY ALL HAVING max(p.num_comments) IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subreddit, year, month, day ORDER BY num_comments DESC, id) AS INTEGER) AS rank FROM cand
)
SELECT subreddit, year, month, day, rank, id, num_comments FROM ranked WHERE rank <= 10
