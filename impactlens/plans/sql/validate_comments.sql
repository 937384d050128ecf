-- Reply rows breaking each rule.
SELECT * FROM (VALUES
 ('null_id', (SELECT count(*) FROM comments WHERE id IS NULL)),
 ('null_subreddit', (SELECT count(*) FROM comments WHERE subreddit IS NULL)),
 ('null_year_month', (SELECT count(*) FROM comments WHERE year IS NULL OR month IS NULL)),
 ('bad_created_utc', (SELECT count(*) FROM comments WHERE NOT coalesce((created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')), false))),
 ('month_mismatch', (SELECT count(*) FROM comments WHERE coalesce(((created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) AND year IS NOT NULL AND month IS NOT NULL AND (year(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000)) <> year OR month(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000)) <> month)), false))),
 ('name_mismatch', (SELECT count(*) FROM comments WHERE name <> 't1_' || id)),
 ('bad_link_id', (SELECT count(*) FROM comments WHERE link_id IS NULL OR NOT starts_with(link_id, 't3_'))),
 ('bad_parent_id', (SELECT count(*) FROM comments WHERE parent_id IS NULL OR NOT (starts_with(parent_id, 't1_') OR starts_with(parent_id, 't3_')))),
 ('bad_controversiality', (SELECT count(*) FROM comments WHERE controversiality NOT IN (0, 1)))
) AS t(rule, violations)
