WITH film_ids AS (SELECT DISTINCT item_id FROM film_meta),
listed AS (
  SELECT CASE WHEN regexp_full_match(trim(movie_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(movie_id) AS INT) END AS item_id
  FROM film_list
),
logged AS (
  SELECT CASE WHEN regexp_full_match(trim(movie_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(movie_id) AS INT) END AS item_id,
         coalesce(
           regexp_full_match(trim(user_id), '[+-]?[0-9]+') AND TRY_CAST(trim(user_id) AS INT) IS NOT NULL
           AND regexp_full_match(trim(movie_id), '[+-]?[0-9]+') AND TRY_CAST(trim(movie_id) AS INT) IS NOT NULL
           AND regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS valid
  FROM rating_log
),
unknown(source, n) AS (
  SELECT 'film_ratings', count(*) FROM film_ratings WHERE item_id NOT IN (FROM film_ids)
  UNION ALL SELECT 'tag_links', count(*) FROM tag_links WHERE item_id NOT IN (FROM film_ids)
  UNION ALL SELECT 'film_list', count(*) FROM listed WHERE item_id NOT IN (FROM film_ids)
  UNION ALL SELECT 'rating_log', count(*) FROM logged WHERE item_id NOT IN (FROM film_ids)
),
invalid(source, n) AS (
  SELECT 'film_ratings', count(*) FROM film_ratings
  WHERE coalesce(rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), true)
  UNION ALL SELECT 'film_list', count(*) FROM listed WHERE item_id IS NULL
  UNION ALL SELECT 'rating_log', count(*) FROM logged WHERE NOT valid
  UNION ALL SELECT 'review_train', count(*) FROM review_train WHERE coalesce(sentiment NOT IN (0, 1), true)
),
conflicts(source, n) AS (
  SELECT 'film_ratings', count(*) FROM (
    SELECT 1 FROM (SELECT DISTINCT * FROM film_ratings) GROUP BY item_id, user_id HAVING count(*) > 1)
  UNION ALL SELECT 'tag_links', count(*) FROM (
    SELECT 1 FROM (SELECT DISTINCT * FROM tag_links) GROUP BY item_id, tag_id HAVING count(*) > 1)
  UNION ALL SELECT 'review_train', count(*) FROM (
    SELECT 1 FROM (SELECT DISTINCT * FROM review_train) GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'review_test', count(*) FROM (
    SELECT 1 FROM (SELECT DISTINCT * FROM review_test) GROUP BY id HAVING count(*) > 1)
),
sizes(source, rows, different) AS (
  SELECT 'film_meta', (SELECT count(*) FROM film_meta), (SELECT count(*) FROM (SELECT DISTINCT * FROM film_meta))
  UNION ALL SELECT 'film_ratings', (SELECT count(*) FROM film_ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM film_ratings))
  UNION ALL SELECT 'tag_names', (SELECT count(*) FROM tag_names), (SELECT count(*) FROM (SELECT DISTINCT * FROM tag_names))
  UNION ALL SELECT 'tag_links', (SELECT count(*) FROM tag_links), (SELECT count(*) FROM (SELECT DISTINCT * FROM tag_links))
  UNION ALL SELECT 'film_list', (SELECT count(*) FROM film_list), (SELECT count(*) FROM (SELECT DISTINCT * FROM film_list))
  UNION ALL SELECT 'rating_log', (SELECT count(*) FROM rating_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_log))
  UNION ALL SELECT 'review_train', (SELECT count(*) FROM review_train), (SELECT count(*) FROM (SELECT DISTINCT * FROM review_train))
  UNION ALL SELECT 'review_test', (SELECT count(*) FROM review_test), (SELECT count(*) FROM (SELECT DISTINCT * FROM review_test))
)
SELECT source, rows, rows - different AS repeated, invalid.n AS invalid, unknown.n AS unknown_film,
       CASE WHEN source = 'tag_links' THEN
         (SELECT count(*) FROM tag_links WHERE tag_id NOT IN (SELECT tag_id FROM tag_names)) END AS unknown_tag,
       conflicts.n AS conflicts
FROM sizes
LEFT JOIN invalid USING (source)
LEFT JOIN unknown USING (source)
LEFT JOIN conflicts USING (source)
