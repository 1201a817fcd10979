-- Highest stored rating among the items linked to each tag text.
SELECT t.tag, max(m.avg_rating) AS max_rating
FROM tag_links l
JOIN tag_names t ON l.tag_id = t.tag_id
JOIN film_meta m ON l.item_id = m.item_id
GROUP BY t.tag
