-- Reply rows per community and month.
SELECT subreddit, year, month, count(*) AS n_rows
FROM comments WHERE subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
