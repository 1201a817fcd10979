WITH listed AS (
  SELECT TRY_CAST(trim(movie_id) AS INT)::BIGINT AS item_id, title, genres
  FROM film_list
  WHERE regexp_full_match(trim(movie_id), '[+-]?[0-9]+') AND TRY_CAST(trim(movie_id) AS INT) IS NOT NULL
),
titles AS (SELECT item_id, min(title) AS title FROM listed GROUP BY item_id),
genres AS (
  SELECT item_id, list_sort(list(DISTINCT genre)) AS genres
  FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM listed)
  WHERE genre <> ''
  GROUP BY item_id
),
tags AS (
  SELECT item_id, list({'tag': tag, 'num': num} ORDER BY num DESC, tag) AS tags
  FROM (
    SELECT item_id, tag, sum(num)::BIGINT AS num
    FROM tag_links JOIN (SELECT DISTINCT tag_id, tag FROM tag_names) USING (tag_id)
    GROUP BY item_id, tag
  )
  GROUP BY item_id
),
rated AS (
  SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating
  FROM film_ratings
  WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
  GROUP BY item_id
),
meta AS (
  SELECT * FROM film_meta WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY title NULLS LAST, directed_by NULLS FIRST, starring NULLS FIRST
  ) = 1
)
SELECT item_id, coalesce(meta.title, titles.title) AS title, directed_by, starring,
       coalesce(genres, []) AS genres, coalesce(tags, []) AS tags,
       coalesce(ratings, 0) AS ratings, mean_rating
FROM meta
FULL JOIN titles USING (item_id)
LEFT JOIN genres USING (item_id)
LEFT JOIN tags USING (item_id)
LEFT JOIN rated USING (item_id)
