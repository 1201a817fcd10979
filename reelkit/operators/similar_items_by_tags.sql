-- Brute-force cosine over every pair of items sharing a tag, kept above 0.6.
WITH v AS (
  SELECT item_id, tag_id, CAST(sum(num) AS DOUBLE) AS w FROM tag_links GROUP BY item_id, tag_id
),
n AS (SELECT item_id, sqrt(sum(w * w)) AS norm FROM v GROUP BY item_id),
d AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.w * b.w) AS dot
  FROM v a JOIN v b ON a.tag_id = b.tag_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id
)
SELECT d.i AS item_id, d.j AS similar_id, least(d.dot / (na.norm * nb.norm), 1.0) AS score
FROM d JOIN n na ON na.item_id = d.i JOIN n nb ON nb.item_id = d.j
WHERE na.norm > 0 AND nb.norm > 0 AND d.dot / (na.norm * nb.norm) > 0.6
