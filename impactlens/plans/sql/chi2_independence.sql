-- Pearson chi-square test of the before/after comment totals (pooled baseline); the p-value
-- is the regularized upper incomplete gamma function summed as a series.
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
  SELECT subreddit, year, month, day, 'before' AS period, CAST(before AS DOUBLE) AS o FROM cont
  UNION ALL SELECT subreddit, year, month, day, 'after', CAST(after AS DOUBLE) FROM cont
), totals AS (SELECT count(*) / 2 AS k, sum(o) AS n FROM cells),
rt AS (SELECT period, sum(o) AS r FROM cells GROUP BY period),
ct AS (SELECT subreddit, year, month, day, sum(o) AS c FROM cells GROUP BY ALL),
e AS (
  SELECT x.o, rt.r, ct.c, t.k, rt.r * ct.c / t.n AS ex
  FROM cells x JOIN rt USING (period) JOIN ct ON ct.subreddit = x.subreddit AND ct.year = x.year
    AND ct.month = x.month AND ct.day IS NOT DISTINCT FROM x.day
  JOIN totals t ON true
), s AS (
  SELECT max(k) - 1 AS dof, min(least(r, c)) AS min_margin,
    sum(CASE WHEN k = 2 THEN greatest(abs(o - ex) - 0.5, 0) ^ 2 / ex ELSE (o - ex) ^ 2 / ex END) AS stat
  FROM e
), f AS (
  SELECT dof, CASE WHEN min_margin > 0 AND dof IS NOT NULL THEN CASE WHEN dof = 0 THEN 0.0 ELSE stat END END AS statistic FROM s
)
SELECT statistic, CAST(dof AS INTEGER) AS dof,
  CASE WHEN statistic IS NULL THEN NULL WHEN dof = 0 OR statistic = 0 THEN 1.0 ELSE
    greatest(0.0, least(1.0, 1 - list_sum(list_transform(
      range(0, CAST(statistic / 2 + 10 * sqrt(statistic / 2) + 60 AS BIGINT)),
      lambda i: exp((dof / 2.0 + i) * ln(statistic / 2.0) - statistic / 2.0 - lgamma(dof / 2.0 + i + 1))))))
  END AS p_value
FROM f
