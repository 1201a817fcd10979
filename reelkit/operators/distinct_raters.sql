-- Distinct users with at least one fully valid rating-log row.
SELECT DISTINCT TRY_CAST(trim(user_id) AS INTEGER) AS user_id
FROM rating_log
WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(movie_id) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?')
