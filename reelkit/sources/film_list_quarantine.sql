-- Catalog rows whose id, after trimming blanks, is not a 32-bit integer.
SELECT movie_id, title, genres, 'movie_id is not a 32-bit integer' AS reason
FROM film_list
WHERE NOT coalesce(regexp_full_match(trim(movie_id), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(movie_id) AS INTEGER) IS NOT NULL, false)
