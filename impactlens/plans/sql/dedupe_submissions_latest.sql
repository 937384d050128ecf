-- Latest crawl of each post id: greatest retrieved_on, then num_comments, then score (nulls
-- lowest); remaining ties go to the greatest row, column by column, so the pick is deterministic.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
    num_comments DESC NULLS LAST, score DESC NULLS LAST, archived DESC NULLS LAST, author DESC NULLS LAST, author_flair_css_class DESC NULLS LAST, author_flair_text DESC NULLS LAST, created DESC NULLS LAST, created_utc DESC NULLS LAST, distinguished DESC NULLS LAST, domain DESC NULLS LAST, downs DESC NULLS LAST, edited DESC NULLS LAST, "from" DESC NULLS LAST, from_id DESC NULLS LAST, from_kind DESC NULLS LAST, gilded DESC NULLS LAST, hide_score DESC NULLS LAST, is_self DESC NULLS LAST, link_flair_css_class DESC NULLS LAST, link_flair_text DESC NULLS LAST, media DESC NULLS LAST, name DESC NULLS LAST, over_18 DESC NULLS LAST, permalink DESC NULLS LAST, quarantine DESC NULLS LAST, saved DESC NULLS LAST, secure_media DESC NULLS LAST, selftext DESC NULLS LAST, stickied DESC NULLS LAST, subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, thumbnail DESC NULLS LAST, title DESC NULLS LAST, ups DESC NULLS LAST, url DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST) AS rn
  FROM submissions WHERE id IS NOT NULL
) WHERE rn = 1
