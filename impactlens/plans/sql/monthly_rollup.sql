-- Rows, measured rows and comment sums per source, community and month.
WITH rollup AS (
  SELECT 'submissions' AS source, subreddit, year, month, count(*) AS n_rows,
         count(num_comments) AS n_measured, CAST(sum(num_comments) AS BIGINT) AS measure_sum
  FROM submissions WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT 'comments', subreddit, year, month, count(*), NULL, NULL
  FROM comments WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM rollup
