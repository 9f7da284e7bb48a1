SELECT
    study_id,
    model_name,
    count(*) FILTER (label = 0 AND predicted = 0) AS tn,
    count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (label = 1 AND predicted = 1) AS tp,
    tp + fn AS positives,
    tn + fp AS negatives,
    count(*) - positives - negatives AS skipped_rows,
    coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM past_predictions
GROUP BY study_id, model_name
