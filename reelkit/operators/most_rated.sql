-- The ten items with the most rating rows (ties to the lower id), titled.
WITH top AS (
  SELECT item_id, count(*) AS cnt FROM film_ratings
  GROUP BY item_id ORDER BY cnt DESC, item_id ASC LIMIT 10
)
SELECT t.cnt AS count, m.title FROM top t JOIN film_meta m ON m.item_id = t.item_id
