-- Daily posts and replies from 30 days before to 30 days after each release day.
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
  SELECT subreddit, year, month, day, try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE AS d
  FROM cal WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
), grid AS (
  SELECT r.*, CAST(o.offset AS INTEGER) AS offset, r.d + CAST(o.offset AS INTEGER) AS day_date
  FROM rel r, (SELECT unnest(range(-30, 31)) AS offset) o WHERE r.d IS NOT NULL
), p AS (SELECT subreddit, CASE WHEN (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) THEN CAST(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000) AS DATE) END AS day_date, count(*) AS n FROM submissions GROUP BY ALL),
c AS (SELECT subreddit, CASE WHEN (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) THEN CAST(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000) AS DATE) END AS day_date, count(*) AS n FROM comments GROUP BY ALL)
SELECT g.subreddit, g.year, g.month, g.day, g.offset, coalesce(p.n, 0) AS posts, coalesce(c.n, 0) AS replies
FROM grid g LEFT JOIN p ON p.subreddit = g.subreddit AND p.day_date = g.day_date
LEFT JOIN c ON c.subreddit = g.subreddit AND c.day_date = g.day_date
