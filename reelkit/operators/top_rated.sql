-- Items whose stored average rating is one of the ten highest distinct values.
WITH top AS (
  SELECT DISTINCT avg_rating FROM film_meta
  WHERE avg_rating IS NOT NULL
  ORDER BY avg_rating DESC
  LIMIT 10
)
SELECT m.avg_rating AS rating, m.title
FROM film_meta m JOIN top t ON m.avg_rating = t.avg_rating
