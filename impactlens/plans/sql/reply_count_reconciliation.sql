-- Reported comment counts of each post against the replies present.
WITH posts AS (SELECT id, max(num_comments) AS num_comments_max FROM submissions WHERE id IS NOT NULL GROUP BY id),
present AS (SELECT link_id, count(DISTINCT id) AS n FROM comments WHERE id IS NOT NULL GROUP BY link_id)
SELECT p.id, p.num_comments_max, coalesce(r.n, 0) AS replies_present,
       p.num_comments_max - coalesce(r.n, 0) AS gap
FROM posts p LEFT JOIN present r ON r.link_id = 't3_' || p.id
