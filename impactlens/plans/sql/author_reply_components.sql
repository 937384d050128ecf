-- Components of authors linked by replies: each author's smallest reachable author name.
WITH RECURSIVE real_posts AS (
  SELECT DISTINCT id, author FROM submissions WHERE id IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
), real_replies AS (
  SELECT DISTINCT id, author FROM comments WHERE id IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
), children AS (
  SELECT author, parent_id FROM comments WHERE author IS NOT NULL AND author <> '[deleted]' AND parent_id IS NOT NULL
), pairs AS (
  SELECT c.author AS a, p.author AS b FROM children c JOIN real_posts p ON c.parent_id = 't3_' || p.id
  UNION
  SELECT c.author, r.author FROM children c JOIN real_replies r ON c.parent_id = 't1_' || r.id
), edges AS (
  SELECT a AS src, b AS dst FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b
), nodes AS (
  SELECT author FROM submissions WHERE author IS NOT NULL AND author <> '[deleted]'
  UNION SELECT author FROM comments WHERE author IS NOT NULL AND author <> '[deleted]'
), reach(author, other) AS (
  SELECT author, author FROM nodes
  UNION
  SELECT r.author, e.dst FROM reach r JOIN edges e ON e.src = r.other
)
SELECT author, min(other) AS component FROM reach GROUP BY author
