-- Typed release rows from title metadata documents, with previous months.
WITH p AS (
  SELECT title_id, subreddit,
    json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.data.aired.from') AS aired_from
  FROM title_payloads
), d AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(aired_from, 'T', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    THEN CAST(try_strptime(split_part(aired_from, 'T', 1), '%Y-%m-%d') AS DATE) END AS dt
  FROM p
)
SELECT title_id, subreddit, aired_from,
  CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
  CAST(CASE WHEN day(dt) BETWEEN 1 AND 10 THEN CASE WHEN month(dt) = 1 THEN year(dt) - 1 ELSE year(dt) END ELSE -1 END AS INTEGER) AS previous_year,
  CAST(CASE WHEN day(dt) BETWEEN 1 AND 10 THEN CASE WHEN month(dt) = 1 THEN 12 ELSE month(dt) - 1 END ELSE -1 END AS INTEGER) AS previous_month
FROM d
