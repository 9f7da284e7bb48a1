WITH folds AS (
    SELECT
        study_id,
        model_name,
        fold,
        coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) AS f1
    FROM past_predictions
    WHERE label IN (0, 1) AND predicted IN (0, 1) AND fold IS NOT NULL
    GROUP BY study_id, model_name, fold
)
SELECT
    study_id,
    model_name,
    count(*)::INTEGER AS n_folds,
    avg(f1) AS mean_f1,
    stddev_samp(f1) AS sd_f1,
    min(f1) AS min_f1,
    max(f1) AS max_f1,
    first(fold ORDER BY f1, fold) AS worst_fold
FROM folds
GROUP BY study_id, model_name
