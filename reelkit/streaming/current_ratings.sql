WITH timed AS (
  SELECT CAST(trim(user_id) AS INT) AS user_id, CAST(trim(movie_id) AS INT) AS item_id,
         CAST(trim(rating) AS DOUBLE) AS rating, CAST(trim(ts) AS BIGINT) AS ts
  FROM rating_log
  WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND TRY_CAST(trim(user_id) AS INT) IS NOT NULL
    AND regexp_full_match(trim(movie_id), '[+-]?[0-9]+') AND TRY_CAST(trim(movie_id) AS INT) IS NOT NULL
    AND regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(ts), '[0-9]{1,10}')
)
SELECT user_id, item_id, rating, ts
FROM timed
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
