-- Posts in the month before their community's release.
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
)
SELECT p.id, p.subreddit, p.year, p.month, c.year AS release_year, c.month AS release_month,
       c.day AS release_day, p.num_comments
FROM submissions p JOIN calp c ON p.subreddit = c.subreddit AND p.year = c.previous_year AND p.month = c.previous_month
