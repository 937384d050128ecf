-- Top-level keys of archive JSON objects that the source's schema does not declare.
WITH valid AS (
  SELECT split_part(path, '/', 1) AS source, CASE WHEN json_valid(line) THEN line END AS j FROM archive_lines
), objs AS (
  SELECT source, json_keys(j) AS keys FROM valid
  WHERE source IN ('submissions', 'comments') AND json_type(j) = 'OBJECT'
), k AS (SELECT source, unnest(list_distinct(keys)) AS field FROM objs)
SELECT source, field, count(*) AS lines FROM k
WHERE NOT CASE WHEN source = 'submissions'
  THEN list_contains(['archived', 'author', 'author_flair_css_class', 'author_flair_text', 'created', 'created_utc', 'distinguished', 'domain', 'downs', 'edited', 'from', 'from_id', 'from_kind', 'gilded', 'hide_score', 'id', 'is_self', 'link_flair_css_class', 'link_flair_text', 'media', 'name', 'num_comments', 'over_18', 'permalink', 'quarantine', 'retrieved_on', 'saved', 'score', 'secure_media', 'selftext', 'stickied', 'subreddit', 'subreddit_id', 'thumbnail', 'title', 'ups', 'url', 'year', 'month'], field)
  ELSE list_contains(['archived', 'author', 'author_flair_css_class', 'author_flair_text', 'body', 'controversiality', 'created_utc', 'distinguished', 'downs', 'edited', 'gilded', 'id', 'link_id', 'name', 'parent_id', 'retrieved_on', 'score', 'score_hidden', 'subreddit', 'subreddit_id', 'ups', 'year', 'month'], field) END
GROUP BY ALL
