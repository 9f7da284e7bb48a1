SELECT DISTINCT
    study_id,
    model_name,
    score AS cutoff,
    count(*) FILTER (label = 1) OVER from_top AS tp,
    count(*) FILTER (label = 0) OVER from_top AS fp,
    tp / (tp + fp) AS "precision",
    tp / nullif(count(*) FILTER (label = 1) OVER whole_run, 0) AS recall,
    fp / nullif(count(*) FILTER (label = 0) OVER whole_run, 0) AS false_positive_rate
FROM (${scored_predictions})
WINDOW
    whole_run AS (PARTITION BY study_id, model_name),
    from_top AS (PARTITION BY study_id, model_name ORDER BY score DESC)
