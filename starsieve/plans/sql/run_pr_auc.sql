WITH strips AS (
    SELECT
        *,
        (recall - lag(recall, 1, 0) OVER from_top)
            * ("precision" + lag("precision", 1, 1) OVER from_top) / 2 AS area
    FROM (${run_curve_points})
    WINDOW from_top AS (PARTITION BY study_id, model_name ORDER BY cutoff DESC)
)
SELECT study_id, model_name, count(cutoff) AS n_points, sum(area) AS pr_auc
FROM (SELECT DISTINCT study_id, model_name FROM past_predictions)
LEFT JOIN strips USING (study_id, model_name)
GROUP BY study_id, model_name
