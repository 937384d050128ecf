-- Latest crawl of each reply id: greatest retrieved_on, then score (nulls lowest); remaining
-- ties go to the greatest row, column by column, so the pick is deterministic.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
    score DESC NULLS LAST, archived DESC NULLS LAST, author DESC NULLS LAST, author_flair_css_class DESC NULLS LAST, author_flair_text DESC NULLS LAST, body DESC NULLS LAST, controversiality DESC NULLS LAST, created_utc DESC NULLS LAST, distinguished DESC NULLS LAST, downs DESC NULLS LAST, edited DESC NULLS LAST, gilded DESC NULLS LAST, link_id DESC NULLS LAST, name DESC NULLS LAST, parent_id DESC NULLS LAST, score_hidden DESC NULLS LAST, subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, ups DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST) AS rn
  FROM comments WHERE id IS NOT NULL
) WHERE rn = 1
