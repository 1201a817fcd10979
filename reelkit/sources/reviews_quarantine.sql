-- Labelled reviews whose label is not 0 or 1.
SELECT 'train' AS source, id, CAST(sentiment AS INTEGER) AS sentiment, review,
       'label is not 0 or 1' AS reason
FROM review_train
WHERE NOT coalesce(sentiment IN (0, 1), false)
