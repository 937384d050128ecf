-- Month-over-month change of post and reply counts.
WITH rollup AS (
  SELECT 'submissions' AS source, subreddit, year, month, count(*) AS n_rows
  FROM submissions WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'comments', subreddit, year, month, count(*)
  FROM comments WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT r.source, r.subreddit, r.year, r.month, r.n_rows, coalesce(p.n_rows, 0) AS prev_rows,
  CASE WHEN coalesce(p.n_rows, 0) > 0 THEN r.n_rows / p.n_rows - 1 END AS growth
FROM rollup r LEFT JOIN rollup p ON p.source = r.source AND p.subreddit = r.subreddit
  AND p.year * 12 + p.month = r.year * 12 + r.month - 1
