-- Each item's catalog day, the added-date text before its first 'T'.
SELECT item_id, split_part(date_added, 'T', 1) AS date FROM film_meta
