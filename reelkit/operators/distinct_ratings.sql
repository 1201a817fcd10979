-- Distinct stored average ratings with their dense rank from the top.
SELECT rating, CAST(dense_rank() OVER (ORDER BY rating DESC) AS BIGINT) AS rank
FROM (SELECT DISTINCT avg_rating AS rating FROM film_meta WHERE avg_rating IS NOT NULL)
