-- Repeated rows, recrawled versions and rows without an id per table.
WITH s_rows AS (SELECT DISTINCT * FROM submissions), c_rows AS (SELECT DISTINCT * FROM comments)
SELECT 'submissions' AS source, (SELECT count(*) FROM submissions) AS rows,
  (SELECT count(*) FROM submissions WHERE id IS NULL) AS null_id_rows,
  (SELECT count(DISTINCT id) FROM submissions) AS distinct_ids,
  (SELECT count(*) FROM submissions) - (SELECT count(*) FROM s_rows) AS repeated_rows,
  (SELECT count(*) FROM (SELECT id FROM s_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS multi_version_ids
UNION ALL
SELECT 'comments', (SELECT count(*) FROM comments),
  (SELECT count(*) FROM comments WHERE id IS NULL),
  (SELECT count(DISTINCT id) FROM comments),
  (SELECT count(*) FROM comments) - (SELECT count(*) FROM c_rows),
  (SELECT count(*) FROM (SELECT id FROM c_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2))
