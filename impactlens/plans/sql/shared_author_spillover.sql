-- Neighbouring communities of each release by shared authors, with their activity around it.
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
  SELECT subreddit, author, year * 12 + month AS idx FROM submissions
  WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
  UNION
  SELECT subreddit, author, year * 12 + month FROM comments
  WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
), rel AS (SELECT subreddit, year, month, day, year * 12 + month AS ridx FROM calp WHERE year IS NOT NULL AND month IS NOT NULL),
audience AS (
  SELECT DISTINCT r.subreddit, r.year, r.month, r.day, r.ridx, a.author
  FROM rel r JOIN act a ON a.subreddit = r.subreddit AND a.idx BETWEEN r.ridx - 3 AND r.ridx - 1
), shared AS (
  SELECT u.subreddit, u.year, u.month, u.day, u.ridx, a.subreddit AS neighbour, count(DISTINCT u.author) AS shared_authors
  FROM audience u JOIN act a ON a.author = u.author AND a.subreddit <> u.subreddit AND a.idx BETWEEN u.ridx - 3 AND u.ridx - 1
  GROUP BY ALL
), rows AS (
  SELECT subreddit, year * 12 + month AS idx, count(*) AS n FROM (
    SELECT subreddit, year, month FROM submissions UNION ALL SELECT subreddit, year, month FROM comments
  ) WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT s.subreddit, s.year, s.month, s.day, s.neighbour, s.shared_authors,
  coalesce(m.n, 0) AS neighbour_release_rows, coalesce(p.n, 0) AS neighbour_previous_rows
FROM shared s LEFT JOIN rows m ON m.subreddit = s.neighbour AND m.idx = s.ridx
LEFT JOIN rows p ON p.subreddit = s.neighbour AND p.idx = s.ridx - 1
