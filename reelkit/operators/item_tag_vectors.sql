-- Total times each tag was attached to each item.
SELECT item_id, tag_id, CAST(sum(num) AS BIGINT) AS weight FROM tag_links GROUP BY item_id, tag_id
