-- Post rows breaking each rule.
SELECT * FROM (VALUES
 ('null_id', (SELECT count(*) FROM submissions WHERE id IS NULL)),
 ('null_subreddit', (SELECT count(*) FROM submissions WHERE subreddit IS NULL)),
 ('null_year_month', (SELECT count(*) FROM submissions WHERE year IS NULL OR month IS NULL)),
 ('month_out_of_range', (SELECT count(*) FROM submissions WHERE month NOT BETWEEN 1 AND 12)),
 ('bad_created_utc', (SELECT count(*) FROM submissions WHERE NOT coalesce((created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')), false))),
 ('month_mismatch', (SELECT count(*) FROM submissions WHERE coalesce(((created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) AND year IS NOT NULL AND month IS NOT NULL AND (year(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000)) <> year OR month(epoch_ms(TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000)) <> month)), false))),
 ('negative_num_comments', (SELECT count(*) FROM submissions WHERE num_comments < 0)),
 ('name_mismatch', (SELECT count(*) FROM submissions WHERE name <> 't3_' || id)),
 ('created_offset', (SELECT count(*) FROM submissions WHERE created IS NOT NULL AND (created_utc IS NOT NULL AND regexp_full_match(created_utc, '[0-9]+(\.0)?')) AND created - TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) <> 28800))
) AS t(rule, violations)
