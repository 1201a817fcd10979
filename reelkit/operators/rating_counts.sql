-- Rating rows per item, every row counted.
SELECT item_id, count(*) AS count FROM film_ratings GROUP BY item_id
