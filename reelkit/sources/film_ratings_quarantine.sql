-- Star ratings that are not one of the ten half-star values, with the reason.
SELECT item_id, user_id, rating,
       CASE WHEN rating IS NULL THEN 'null rating' ELSE 'rating is not a half-star value' END AS reason
FROM film_ratings
WHERE rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
