-- Euclidean length of each item's tag-use vector.
SELECT item_id, sqrt(sum(CAST(weight AS DOUBLE) * weight)) AS norm
FROM (SELECT item_id, tag_id, sum(num) AS weight FROM tag_links GROUP BY item_id, tag_id)
GROUP BY item_id
