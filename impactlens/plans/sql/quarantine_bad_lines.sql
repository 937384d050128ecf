-- Archive lines that are not JSON objects, or whose first declared non-string field (in schema
-- order) holds a value its type cannot: bigint needs a 64-bit JSON integer, boolean true/false.
WITH present AS (
  SELECT path, line_no, CASE WHEN json_valid(line) THEN line END AS j, split_part(path, '/', 1) AS source
  FROM archive_lines
  WHERE split_part(path, '/', 1) IN ('submissions', 'comments') AND NOT regexp_full_match(line, '\s*')
), judged AS (
  SELECT path, line_no,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' END AS malformed,
    CASE WHEN json_type(j) = 'OBJECT' THEN
      CASE WHEN source = 'submissions' THEN CASE
      WHEN NOT (json_type(j, '$."archived"') IS NULL OR json_type(j, '$."archived"') IN ('NULL', 'BOOLEAN')) THEN 'archived'
      WHEN NOT (json_type(j, '$."created"') IS NULL OR json_type(j, '$."created"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."created"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."created"') AS UBIGINT) <= 9223372036854775807)) THEN 'created'
      WHEN NOT (json_type(j, '$."downs"') IS NULL OR json_type(j, '$."downs"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."downs"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."downs"') AS UBIGINT) <= 9223372036854775807)) THEN 'downs'
      WHEN NOT (json_type(j, '$."edited"') IS NULL OR json_type(j, '$."edited"') IN ('NULL', 'BOOLEAN')) THEN 'edited'
      WHEN NOT (json_type(j, '$."gilded"') IS NULL OR json_type(j, '$."gilded"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."gilded"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."gilded"') AS UBIGINT) <= 9223372036854775807)) THEN 'gilded'
      WHEN NOT (json_type(j, '$."hide_score"') IS NULL OR json_type(j, '$."hide_score"') IN ('NULL', 'BOOLEAN')) THEN 'hide_score'
      WHEN NOT (json_type(j, '$."is_self"') IS NULL OR json_type(j, '$."is_self"') IN ('NULL', 'BOOLEAN')) THEN 'is_self'
      WHEN NOT (json_type(j, '$."num_comments"') IS NULL OR json_type(j, '$."num_comments"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."num_comments"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."num_comments"') AS UBIGINT) <= 9223372036854775807)) THEN 'num_comments'
      WHEN NOT (json_type(j, '$."over_18"') IS NULL OR json_type(j, '$."over_18"') IN ('NULL', 'BOOLEAN')) THEN 'over_18'
      WHEN NOT (json_type(j, '$."quarantine"') IS NULL OR json_type(j, '$."quarantine"') IN ('NULL', 'BOOLEAN')) THEN 'quarantine'
      WHEN NOT (json_type(j, '$."retrieved_on"') IS NULL OR json_type(j, '$."retrieved_on"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."retrieved_on"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."retrieved_on"') AS UBIGINT) <= 9223372036854775807)) THEN 'retrieved_on'
      WHEN NOT (json_type(j, '$."saved"') IS NULL OR json_type(j, '$."saved"') IN ('NULL', 'BOOLEAN')) THEN 'saved'
      WHEN NOT (json_type(j, '$."score"') IS NULL OR json_type(j, '$."score"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."score"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."score"') AS UBIGINT) <= 9223372036854775807)) THEN 'score'
      WHEN NOT (json_type(j, '$."stickied"') IS NULL OR json_type(j, '$."stickied"') IN ('NULL', 'BOOLEAN')) THEN 'stickied'
      WHEN NOT (json_type(j, '$."ups"') IS NULL OR json_type(j, '$."ups"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."ups"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."ups"') AS UBIGINT) <= 9223372036854775807)) THEN 'ups'
    END
      ELSE CASE
      WHEN NOT (json_type(j, '$."archived"') IS NULL OR json_type(j, '$."archived"') IN ('NULL', 'BOOLEAN')) THEN 'archived'
      WHEN NOT (json_type(j, '$."controversiality"') IS NULL OR json_type(j, '$."controversiality"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."controversiality"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."controversiality"') AS UBIGINT) <= 9223372036854775807)) THEN 'controversiality'
      WHEN NOT (json_type(j, '$."downs"') IS NULL OR json_type(j, '$."downs"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."downs"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."downs"') AS UBIGINT) <= 9223372036854775807)) THEN 'downs'
      WHEN NOT (json_type(j, '$."gilded"') IS NULL OR json_type(j, '$."gilded"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."gilded"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."gilded"') AS UBIGINT) <= 9223372036854775807)) THEN 'gilded'
      WHEN NOT (json_type(j, '$."retrieved_on"') IS NULL OR json_type(j, '$."retrieved_on"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."retrieved_on"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."retrieved_on"') AS UBIGINT) <= 9223372036854775807)) THEN 'retrieved_on'
      WHEN NOT (json_type(j, '$."score"') IS NULL OR json_type(j, '$."score"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."score"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."score"') AS UBIGINT) <= 9223372036854775807)) THEN 'score'
      WHEN NOT (json_type(j, '$."score_hidden"') IS NULL OR json_type(j, '$."score_hidden"') IN ('NULL', 'BOOLEAN')) THEN 'score_hidden'
      WHEN NOT (json_type(j, '$."ups"') IS NULL OR json_type(j, '$."ups"') IN ('NULL', 'BIGINT') OR (json_type(j, '$."ups"') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$."ups"') AS UBIGINT) <= 9223372036854775807)) THEN 'ups'
    END END
    END AS bad_field
  FROM present
)
SELECT path, line_no, coalesce(malformed, 'type_mismatch') AS reason, bad_field AS field
FROM judged WHERE malformed IS NOT NULL OR bad_field IS NOT NULL
