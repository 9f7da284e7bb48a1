-- The predictions that have a label and a usable score.
SELECT * FROM past_predictions WHERE label IN (0, 1) AND isfinite(score)
