WITH objects AS (
    SELECT study_id, object_no, model_name, bool_and(label = predicted) AS is_right
    FROM past_predictions
    WHERE label IN (0, 1) AND predicted IN (0, 1)
    GROUP BY study_id, object_no, model_name
)
SELECT
    study_id,
    a.model_name AS model_a,
    b.model_name AS model_b,
    count(*) AS shared_objects,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM objects AS a
JOIN objects AS b USING (study_id, object_no)
WHERE a.model_name < b.model_name
GROUP BY study_id, model_a, model_b
