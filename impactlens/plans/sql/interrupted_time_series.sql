-- Segmented regression of monthly rows on months from the release, one line per side.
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
), rel AS (
  SELECT subreddit, year, month, day FROM calp WHERE year IS NOT NULL AND month IS NOT NULL
), grid AS (
  SELECT *, 'submissions' AS source FROM rel UNION ALL SELECT *, 'comments' FROM rel
), fit AS (
  SELECT subreddit, release_year, release_month, release_day, source,
    count(*) FILTER (WHERE period = 'before') AS n_b, count(*) FILTER (WHERE period = 'after') AS n_a,
    regr_intercept(count, year * 12 + month - release_year * 12 - release_month) FILTER (WHERE period = 'before') AS i_b,
    regr_slope(count, year * 12 + month - release_year * 12 - release_month) FILTER (WHERE period = 'before') AS s_b,
    regr_intercept(count, year * 12 + month - release_year * 12 - release_month) FILTER (WHERE period = 'after') AS i_a,
    regr_slope(count, year * 12 + month - release_year * 12 - release_month) FILTER (WHERE period = 'after') AS s_a
  FROM monthly GROUP BY ALL
)
SELECT g.subreddit, g.year, g.month, g.day, g.source,
  coalesce(f.n_b, 0) AS n_before, coalesce(f.n_a, 0) AS n_after,
  CASE WHEN f.n_b >= 3 AND f.n_a >= 3 THEN f.i_b END AS b0,
  CASE WHEN f.n_b >= 3 AND f.n_a >= 3 THEN f.s_b END AS b1,
  CASE WHEN f.n_b >= 3 AND f.n_a >= 3 THEN f.i_a - f.i_b END AS level_change,
  CASE WHEN f.n_b >= 3 AND f.n_a >= 3 THEN f.s_a - f.s_b END AS slope_change
FROM grid g LEFT JOIN fit f ON f.subreddit = g.subreddit AND f.release_year = g.year AND f.release_month = g.month
  AND f.release_day IS NOT DISTINCT FROM g.day AND f.source = g.source
