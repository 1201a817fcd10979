-- The four leaderboards of the statistics job as one table, k = 10.
WITH top_values AS (
  SELECT DISTINCT avg_rating FROM film_meta WHERE avg_rating IS NOT NULL
  ORDER BY avg_rating DESC LIMIT 10
),
dated AS (
  SELECT split_part(date_added, 'T', 1) AS date, title FROM film_meta WHERE date_added IS NOT NULL
),
top_days AS (SELECT DISTINCT date FROM dated ORDER BY date DESC LIMIT 10),
top_counts AS (
  SELECT item_id, count(*) AS cnt FROM film_ratings
  GROUP BY item_id ORDER BY cnt DESC, item_id ASC LIMIT 10
),
tag_rows AS (
  SELECT t.tag, m.avg_rating AS rating, m.title
  FROM tag_links l
  JOIN tag_names t ON l.tag_id = t.tag_id
  JOIN film_meta m ON l.item_id = m.item_id
),
tag_best AS (SELECT tag, max(rating) AS rating FROM tag_rows GROUP BY tag)
SELECT 'top10_rating' AS report, CAST(NULL AS VARCHAR) AS tag, m.avg_rating AS rating,
       CAST(NULL AS VARCHAR) AS date, CAST(NULL AS BIGINT) AS count, m.title
FROM film_meta m JOIN top_values v ON m.avg_rating = v.avg_rating
UNION ALL
SELECT 'latest10_date', NULL, NULL, d.date, NULL, d.title
FROM dated d JOIN top_days t ON d.date = t.date
UNION ALL
SELECT 'most10_rating', NULL, NULL, NULL, c.cnt, m.title
FROM top_counts c JOIN film_meta m ON m.item_id = c.item_id
UNION ALL
SELECT 'tag_top_rating', r.tag, r.rating, NULL, NULL, r.title
FROM tag_rows r JOIN tag_best b ON r.tag = b.tag AND r.rating = b.rating
