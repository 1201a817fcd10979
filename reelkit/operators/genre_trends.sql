WITH timed AS (
  SELECT CAST(trim(user_id) AS INT) AS user_id, CAST(trim(movie_id) AS INT) AS item_id,
         CAST(trim(rating) AS DOUBLE) AS rating, CAST(trim(ts) AS BIGINT) AS ts
  FROM rating_log
  WHERE regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND TRY_CAST(trim(user_id) AS INT) IS NOT NULL
    AND regexp_full_match(trim(movie_id), '[+-]?[0-9]+') AND TRY_CAST(trim(movie_id) AS INT) IS NOT NULL
    AND regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(ts), '[0-9]{1,10}')
),
genres AS (
  SELECT DISTINCT item_id, genre
  FROM (
    SELECT TRY_CAST(trim(movie_id) AS INT) AS item_id, unnest(string_split(genres, '|')) AS genre
    FROM film_list
    WHERE regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
  )
  WHERE item_id IS NOT NULL AND genre <> ''
)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, genre, count(*) AS ratings,
       count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM timed JOIN genres USING (item_id)
GROUP BY ALL
