-- Per tag text, the linked items tied at the tag's highest stored rating.
WITH rows AS (
  SELECT t.tag, m.avg_rating AS rating, m.title
  FROM tag_links l
  JOIN tag_names t ON l.tag_id = t.tag_id
  JOIN film_meta m ON l.item_id = m.item_id
),
best AS (SELECT tag, max(rating) AS rating FROM rows GROUP BY tag)
SELECT r.tag, r.rating, r.title FROM rows r JOIN best b ON r.tag = b.tag AND r.rating = b.rating
