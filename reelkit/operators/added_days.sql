-- Distinct catalog days with the number of items added on each.
SELECT split_part(date_added, 'T', 1) AS date, count(*) AS films
FROM film_meta WHERE date_added IS NOT NULL GROUP BY 1
