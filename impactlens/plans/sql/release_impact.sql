-- U tests per release and source (all distinct calendar rows; undated ones get nulls)
-- and the pooled chi-square test, in one report.
WITH RECURSIVE cal AS (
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
), samples AS (
  SELECT c.subreddit, c.year AS ry, c.month AS rm, c.day AS rd, a.source,
    CASE WHEN a.year * 12 + a.month < c.year * 12 + c.month THEN 'before' ELSE 'after' END AS period,
    a.year, a.month, CAST(count(*) AS DOUBLE) AS value
  FROM calp c JOIN act a ON a.subreddit = c.subreddit
  WHERE c.year IS NOT NULL AND c.month IS NOT NULL AND a.year IS NOT NULL AND a.month IS NOT NULL
  GROUP BY ALL
), rel AS (
  SELECT subreddit, year, month, day FROM calp WHERE year IS NOT NULL AND month IS NOT NULL
), grid AS (SELECT *, 'submissions' AS source FROM rel UNION ALL SELECT *, 'comments' AS source FROM rel
), stats AS (
  SELECT g.subreddit, g.year, g.month, g.day, g.source,
    (SELECT count(*) FROM samples s WHERE s.subreddit = g.subreddit AND s.ry = g.year AND s.rm = g.month
       AND s.rd IS NOT DISTINCT FROM g.day AND s.source = g.source AND s.period = 'before') AS n1,
    (SELECT count(*) FROM samples s WHERE s.subreddit = g.subreddit AND s.ry = g.year AND s.rm = g.month
       AND s.rd IS NOT DISTINCT FROM g.day AND s.source = g.source AND s.period = 'after') AS n2,
    (SELECT sum(CASE WHEN x.value > y.value THEN 1.0 WHEN x.value = y.value THEN 0.5 ELSE 0 END)
       FROM samples x JOIN samples y ON x.subreddit = y.subreddit AND x.ry = y.ry AND x.rm = y.rm
         AND x.rd IS NOT DISTINCT FROM y.rd AND x.source = y.source
       WHERE x.subreddit = g.subreddit AND x.ry = g.year AND x.rm = g.month AND x.rd IS NOT DISTINCT FROM g.day
         AND x.source = g.source AND x.period = 'before' AND y.period = 'after') AS u,
    (SELECT coalesce(sum(t * t * t - t), 0) FROM (
       SELECT count(*) AS t FROM samples s WHERE s.subreddit = g.subreddit AND s.ry = g.year AND s.rm = g.month
         AND s.rd IS NOT DISTINCT FROM g.day AND s.source = g.source GROUP BY s.value)) AS tie
  FROM grid g
), typed AS (
  SELECT *, CASE WHEN n1 = 0 OR n2 = 0 THEN NULL WHEN tie = 0 AND least(n1, n2) <= 8 THEN 'exact' ELSE 'asymptotic' END AS method,
    n1 * n2 / 12.0 * (n1 + n2 + 1 - tie / ((n1 + n2) * (n1 + n2 - 1.0))) AS v
  FROM stats
), sizes AS (SELECT DISTINCT least(n1, n2) AS m, greatest(n1, n2) AS n FROM typed WHERE method = 'exact'),
steps(m, n, i, c) AS (
  SELECT m, n, 0, list_transform(range(0, m * n + 1), lambda k: CASE WHEN k = 0 THEN 1::HUGEINT ELSE 0::HUGEINT END) FROM sizes
  UNION ALL
  SELECT m, n, i + 1, list_transform(range(0, m * n + 1), lambda u: list_sum(list_transform(range(0, u // (i + 1) + 1),
    lambda j: c[u - j * (i + 1) + 1] - CASE WHEN u - j * (i + 1) - n - (i + 1) >= 0 THEN c[u - j * (i + 1) - n - (i + 1) + 1] ELSE 0::HUGEINT END)))
  FROM steps WHERE i < m
), dist AS (SELECT m, n, c FROM steps WHERE i = m),
p AS (
  SELECT t.*,
    CASE WHEN method = 'exact' THEN CAST(list_sum(d.c[1:CAST(u AS BIGINT) + 1]) AS DOUBLE) / CAST(list_sum(d.c) AS DOUBLE)
         WHEN v <= 0 THEN 1.0 ELSE (CASE WHEN ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) = 0 THEN 0.5 WHEN ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) > 0 THEN 1 - 0.5 * greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(0, CAST(((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2 + 10 * sqrt(((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2) + 60 AS BIGINT)), lambda i: exp((0.5 + i) * ln(((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2) - ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2 - lgamma(1.5 + i)))))) ELSE 0.5 * greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(0, CAST(((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2 + 10 * sqrt(((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2) + 60 AS BIGINT)), lambda i: exp((0.5 + i) * ln(((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2) - ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) * ((u - n1 * n2 / 2.0 + 0.5) / sqrt(v)) / 2 - lgamma(1.5 + i)))))) END) END AS p_less,
    CASE WHEN method = 'exact' THEN CAST(list_sum(d.c[1:CAST(n1 * n2 - u AS BIGINT) + 1]) AS DOUBLE) / CAST(list_sum(d.c) AS DOUBLE)
         WHEN v <= 0 THEN 1.0 ELSE (CASE WHEN ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) = 0 THEN 0.5 WHEN ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) > 0 THEN 1 - 0.5 * greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(0, CAST(((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2 + 10 * sqrt(((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2) + 60 AS BIGINT)), lambda i: exp((0.5 + i) * ln(((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2) - ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2 - lgamma(1.5 + i)))))) ELSE 0.5 * greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(0, CAST(((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2 + 10 * sqrt(((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2) + 60 AS BIGINT)), lambda i: exp((0.5 + i) * ln(((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2) - ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) * ((n1 * n2 / 2.0 - u + 0.5) / sqrt(v)) / 2 - lgamma(1.5 + i)))))) END) END AS p_greater
  FROM typed t LEFT JOIN dist d ON d.m = least(t.n1, t.n2) AND d.n = greatest(t.n1, t.n2)
), mw AS (
SELECT subreddit, year, month, day, source, n1, n2,
  CAST(CASE WHEN method IS NOT NULL THEN u END AS DOUBLE) AS u,
  CASE WHEN method IS NOT NULL THEN greatest(0.0, least(1.0, p_less)) END AS p_value, method
FROM p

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
), chi AS (
SELECT statistic, CAST(dof AS INTEGER) AS dof,
  CASE WHEN statistic IS NULL THEN NULL WHEN dof = 0 OR statistic = 0 THEN 1.0 ELSE
    greatest(0.0, least(1.0, 1 - list_sum(list_transform(
      range(0, CAST(statistic / 2 + 10 * sqrt(statistic / 2) + 60 AS BIGINT)),
      lambda i: exp((dof / 2.0 + i) * ln(statistic / 2.0) - statistic / 2.0 - lgamma(dof / 2.0 + i + 1))))))
  END AS p_value
FROM f

)
SELECT 'mann_whitney' AS test, subreddit, year, month, day, source, u AS statistic, p_value FROM mw
UNION ALL
SELECT 'mann_whitney', subreddit, year, month, day, src.source, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM calp, (SELECT 'submissions' AS source UNION ALL SELECT 'comments') src WHERE year IS NULL OR month IS NULL
UNION ALL
SELECT 'chi2', NULL, NULL, NULL, NULL, NULL, statistic, p_value FROM chi
