-- One-sided U test per release and source on daily counts, 30 days before the release day against it and the 29 after.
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
), rel0 AS (
  SELECT DISTINCT subreddit, year, month, day, CAST(try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) AS d
  FROM releases WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
), days AS (
  SELECT r.*, CAST(o.offset AS INTEGER) AS offset FROM rel0 r, (SELECT unnest(range(-30, 30)) AS offset) o WHERE r.d IS NOT NULL
), pd AS (SELECT subreddit, CASE WHEN (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) THEN CAST(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000) AS DATE) END AS day_date, count(*) AS n FROM submissions GROUP BY ALL),
cd AS (SELECT subreddit, CASE WHEN (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) THEN CAST(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000) AS DATE) END AS day_date, count(*) AS n FROM comments GROUP BY ALL),
samples AS (
  SELECT g.subreddit, g.year AS ry, g.month AS rm, g.day AS rd, 'submissions' AS source,
    CASE WHEN g.offset < 0 THEN 'before' ELSE 'after' END AS period, CAST(coalesce(x.n, 0) AS DOUBLE) AS value
  FROM days g LEFT JOIN pd x ON x.subreddit = g.subreddit AND x.day_date = g.d + g.offset
  UNION ALL
  SELECT g.subreddit, g.year, g.month, g.day, 'comments',
    CASE WHEN g.offset < 0 THEN 'before' ELSE 'after' END, CAST(coalesce(x.n, 0) AS DOUBLE)
  FROM days g LEFT JOIN cd x ON x.subreddit = g.subreddit AND x.day_date = g.d + g.offset
), rel AS (
  SELECT subreddit, year, month, day FROM rel0 WHERE d IS NOT NULL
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
)
SELECT subreddit, year, month, day, source, n1, n2,
  CAST(CASE WHEN method IS NOT NULL THEN u END AS DOUBLE) AS u,
  CASE WHEN method IS NOT NULL THEN greatest(0.0, least(1.0, p_less)) END AS p_value, method
FROM p
