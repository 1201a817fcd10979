-- Catalog rows whose id, after trimming blanks, is a 32-bit integer.
SELECT TRY_CAST(trim(movie_id) AS INTEGER) AS item_id, title, genres
FROM film_list
WHERE regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(movie_id) AS INTEGER) IS NOT NULL
