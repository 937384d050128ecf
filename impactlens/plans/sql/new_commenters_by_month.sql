-- Reply authors by the month of their first reply in the community.
WITH firsts AS (
  SELECT subreddit, author, min(year * 12 + month) AS idx FROM comments
  WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
  GROUP BY ALL
)
SELECT subreddit, CAST((idx - 1) // 12 AS INTEGER) AS year, CAST(idx - ((idx - 1) // 12) * 12 AS INTEGER) AS month,
       count(*) AS new_authors
FROM firsts GROUP BY ALL
