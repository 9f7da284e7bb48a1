-- The rank-sum form of the area, in which tied scores share their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM (${scored_predictions})
    WINDOW by_score AS (PARTITION BY study_id, model_name ORDER BY score)
)
SELECT
    study_id,
    model_name,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(label * mean_rank) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT DISTINCT study_id, model_name FROM past_predictions)
LEFT JOIN ranked USING (study_id, model_name)
GROUP BY study_id, model_name
