-- Replies per post for each community and month.
WITH rollup AS (
  SELECT 'submissions' AS source, subreddit, year, month, count(*) AS n_rows
  FROM submissions WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'comments', subreddit, year, month, count(*)
  FROM comments WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT subreddit, year, month,
  CAST(coalesce(sum(n_rows) FILTER (WHERE source = 'submissions'), 0) AS BIGINT) AS posts,
  CAST(coalesce(sum(n_rows) FILTER (WHERE source = 'comments'), 0) AS BIGINT) AS replies,
  CASE WHEN coalesce(sum(n_rows) FILTER (WHERE source = 'submissions'), 0) > 0 THEN
    coalesce(sum(n_rows) FILTER (WHERE source = 'comments'), 0) / sum(n_rows) FILTER (WHERE source = 'submissions') END AS ratio
FROM rollup GROUP BY ALL
