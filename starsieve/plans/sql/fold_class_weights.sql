SELECT DISTINCT
    study_id,
    model_name,
    fold,
    count(*) FILTER (label = 1) OVER other_folds AS train_positives,
    count(*) FILTER (label = 0) OVER other_folds AS train_negatives,
    train_negatives / (train_positives + 1e-9) AS positive_weight,
    (train_positives + train_negatives) / nullif(2 * train_positives, 0) AS balanced_positive,
    (train_positives + train_negatives) / nullif(2 * train_negatives, 0) AS balanced_negative
FROM past_predictions
WHERE label IN (0, 1) AND fold IS NOT NULL
WINDOW other_folds AS (
    PARTITION BY study_id, model_name ORDER BY fold
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
)
