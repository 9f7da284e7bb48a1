SELECT
    study_id,
    model_name,
    accuracy,
    "precision",
    recall,
    f1,
    roc_auc,
    rank() OVER (PARTITION BY study_id ORDER BY f1 DESC)::INTEGER AS f1_place,
    rank() OVER (PARTITION BY study_id ORDER BY recall DESC)::INTEGER AS recall_place,
    CASE
        WHEN roc_auc IS NOT NULL
            THEN rank() OVER (PARTITION BY study_id ORDER BY roc_auc DESC NULLS LAST)::INTEGER
    END AS auc_place,
    f1 - lag(f1) OVER (PARTITION BY model_name ORDER BY study_id) AS f1_change
FROM (${run_confusion_metrics})
JOIN (${run_roc_auc}) USING (study_id, model_name)
