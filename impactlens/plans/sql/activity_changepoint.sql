-- The split of each community's dense monthly reply series with the least squared error.
WITH m AS (
  SELECT subreddit, year * 12 + month AS idx, count(*) AS n FROM comments
  WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), span AS (SELECT subreddit, min(idx) AS lo, max(idx) AS hi FROM m GROUP BY ALL),
dense AS (
  SELECT s.subreddit, g.idx, CAST(coalesce(m.n, 0) AS DOUBLE) AS y
  FROM span s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS idx) g
  LEFT JOIN m ON m.subreddit = s.subreddit AND m.idx = g.idx
), pos AS (
  SELECT subreddit, idx,
    row_number() OVER w - 1 AS n1,
    coalesce(sum(y) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s1,
    coalesce(sum(y * y) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS q1,
    count(*) OVER (PARTITION BY subreddit) AS n, sum(y) OVER (PARTITION BY subreddit) AS s,
    sum(y * y) OVER (PARTITION BY subreddit) AS q
  FROM dense WINDOW w AS (PARTITION BY subreddit ORDER BY idx)
), splits AS (
  SELECT subreddit, idx, s1 / n1 AS mean_before, (s - s1) / (n - n1) AS mean_after,
    greatest(q1 - s1 * s1 / n1 + (q - q1) - (s - s1) * (s - s1) / (n - n1), 0) AS sse
  FROM pos WHERE n >= 6 AND n1 >= 3 AND n - n1 >= 3
), best AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY round(sse, 6), idx) AS r FROM splits
)
SELECT subreddit, CAST((idx - 1) // 12 AS INTEGER) AS change_year,
  CAST(idx - ((idx - 1) // 12) * 12 AS INTEGER) AS change_month, mean_before, mean_after, sse
FROM best WHERE r = 1
