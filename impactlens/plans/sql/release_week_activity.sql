-- Posts and replies per week from four weeks before to eight weeks after each release day.
WITH rel AS (
  SELECT DISTINCT subreddit, year, month, day, try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE AS d
  FROM releases WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
), weeks AS (
  SELECT r.*, CAST(w.week AS INTEGER) AS week FROM rel r, (SELECT unnest(range(-4, 9)) AS week) w WHERE r.d IS NOT NULL
), p AS (SELECT subreddit, CASE WHEN (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) THEN CAST(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000) AS DATE) END AS day_date FROM submissions),
c AS (SELECT subreddit, CASE WHEN (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) THEN CAST(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000) AS DATE) END AS day_date FROM comments)
SELECT w.subreddit, w.year, w.month, w.day, w.week,
  (SELECT count(*) FROM p WHERE p.subreddit = w.subreddit AND p.day_date BETWEEN w.d + 7 * w.week AND w.d + 7 * w.week + 6) AS posts,
  (SELECT count(*) FROM c WHERE c.subreddit = w.subreddit AND c.day_date BETWEEN w.d + 7 * w.week AND w.d + 7 * w.week + 6) AS replies
FROM weeks w
