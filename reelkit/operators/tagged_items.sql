-- Tag links resolved to tag text, stored rating and title.
SELECT l.item_id, l.tag_id, t.tag, l.num, m.avg_rating AS rating, m.title
FROM tag_links l
JOIN tag_names t ON l.tag_id = t.tag_id
JOIN film_meta m ON l.item_id = m.item_id
