-- Labelled rows with a 0/1 label and every unlabelled row, as stored.
SELECT 'train' AS source, id, CAST(sentiment AS INTEGER) AS sentiment, review
FROM review_train WHERE sentiment IN (0, 1)
UNION ALL
SELECT 'test' AS source, id, CAST(NULL AS INTEGER) AS sentiment, review
FROM review_test
