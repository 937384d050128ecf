-- Depth of every reply below its post, walking parent links down from the posts.
WITH RECURSIVE cur AS (
  SELECT id, link_id, parent_id FROM (
    SELECT id, link_id, parent_id, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
      link_id DESC NULLS LAST, parent_id DESC NULLS LAST) AS rn
    FROM comments WHERE id IS NOT NULL
  ) WHERE rn = 1
), d(id, depth) AS (
  SELECT id, 1 FROM cur WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.id, d.depth + 1 FROM cur c JOIN d ON c.parent_id = 't1_' || d.id
)
SELECT c.id, c.link_id, CAST(d.depth AS INTEGER) AS depth, d.depth IS NULL AS broken
FROM cur c LEFT JOIN d ON d.id = c.id
