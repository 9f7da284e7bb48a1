-- The training rows that have a label, with that as a number.
SELECT * REPLACE ((label IN ('1', '1.0'))::INTEGER AS label)
FROM training_rows
WHERE label IN ('1', '1.0', '0', '0.0')
