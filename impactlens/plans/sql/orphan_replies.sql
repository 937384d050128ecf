-- Replies whose post or parent reply is missing.
WITH combos AS (SELECT DISTINCT id, link_id, parent_id FROM comments WHERE id IS NOT NULL),
flags AS (
  SELECT k.id, k.link_id, k.parent_id,
    (k.link_id IS NULL OR NOT starts_with(k.link_id, 't3_')
     OR NOT EXISTS (SELECT 1 FROM submissions s WHERE 't3_' || s.id = k.link_id)) AS missing_post,
    (k.parent_id IS NULL
     OR (starts_with(k.parent_id, 't1_') AND NOT EXISTS (SELECT 1 FROM comments c WHERE 't1_' || c.id = k.parent_id))
     OR (starts_with(k.parent_id, 't3_') AND NOT EXISTS (SELECT 1 FROM submissions s WHERE 't3_' || s.id = k.parent_id))) AS missing_parent
  FROM combos k
)
SELECT * FROM flags WHERE missing_post OR missing_parent
