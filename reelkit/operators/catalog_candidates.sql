-- Distinct catalog ids that are 32-bit integers after trimming blanks.
SELECT DISTINCT TRY_CAST(trim(movie_id) AS INTEGER) AS item_id
FROM film_list
WHERE regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
  AND TRY_CAST(trim(movie_id) AS INTEGER) IS NOT NULL
