-- All non-null release names, duplicates kept, sorted.
SELECT list_sort(list(subreddit) FILTER (WHERE subreddit IS NOT NULL)) AS communities,
       count(subreddit) AS n
FROM releases
