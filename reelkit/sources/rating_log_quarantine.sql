-- Rating-log rows with an invalid user id, film id or rating, as stored, with the reasons.
WITH checked AS (
  SELECT user_id, movie_id, rating, ts,
         coalesce(regexp_full_match(trim(user_id), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL, false) AS user_ok,
         coalesce(regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(movie_id) AS INTEGER) IS NOT NULL, false) AS item_ok,
         coalesce(regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS rating_ok
  FROM rating_log
)
SELECT user_id, movie_id, rating, ts,
       concat_ws('; ',
                 CASE WHEN NOT user_ok THEN 'user_id is not a 32-bit integer' END,
                 CASE WHEN NOT item_ok THEN 'movie_id is not a 32-bit integer' END,
                 CASE WHEN NOT rating_ok THEN 'rating is not a plain decimal' END) AS reason
FROM checked
WHERE NOT (user_ok AND item_ok AND rating_ok)
