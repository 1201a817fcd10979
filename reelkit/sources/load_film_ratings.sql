-- Star ratings that are one of the ten half-star values.
SELECT item_id, user_id, rating FROM film_ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
