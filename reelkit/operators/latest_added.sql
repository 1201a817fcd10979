-- Items added on one of the ten latest distinct catalog days (text before 'T').
WITH dated AS (
  SELECT split_part(date_added, 'T', 1) AS date, title
  FROM film_meta WHERE date_added IS NOT NULL
),
top AS (SELECT DISTINCT date FROM dated ORDER BY date DESC LIMIT 10)
SELECT d.date, d.title FROM dated d JOIN top t ON d.date = t.date
