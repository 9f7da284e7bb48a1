SELECT
    study_id,
    model_name,
    positives + negatives + skipped_rows AS rows_seen,
    * EXCLUDE (study_id, model_name, positives, negatives, skipped_rows)
FROM (${run_confusion_metrics})
