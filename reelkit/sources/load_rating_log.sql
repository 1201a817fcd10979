-- Rating-log rows whose ids are 32-bit integers and whose rating is a plain decimal.
SELECT TRY_CAST(trim(user_id) AS INTEGER) AS user_id,
       TRY_CAST(trim(movie_id) AS INTEGER) AS item_id,
       TRY_CAST(trim(rating) AS DOUBLE) AS rating,
       ts
FROM rating_log
WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(movie_id) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?')
