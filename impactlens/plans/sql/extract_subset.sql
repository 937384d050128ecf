-- Rows of calendar communities in 2016 or from 2019, months 3, 4, 9 and 10.
WITH names AS (SELECT DISTINCT subreddit FROM releases WHERE subreddit IS NOT NULL)
SELECT 'submissions' AS source, id, subreddit, year, month FROM submissions
WHERE subreddit IN (SELECT subreddit FROM names) AND (year = 2016 OR year >= 2019) AND month IN (3, 4, 9, 10)
UNION ALL
SELECT 'comments', id, subreddit, year, month FROM comments
WHERE subreddit IN (SELECT subreddit FROM names) AND (year = 2016 OR year >= 2019) AND month IN (3, 4, 9, 10)
