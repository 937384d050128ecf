-- The 100 threads with the most replies (exact counts; ties by link_id).
WITH counts AS (SELECT link_id, count(*) AS replies FROM comments WHERE link_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY replies DESC, link_id) AS INTEGER) AS rank, link_id, replies
FROM counts ORDER BY replies DESC, link_id LIMIT 100
