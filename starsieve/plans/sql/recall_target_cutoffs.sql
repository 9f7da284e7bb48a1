WITH points AS (
    SELECT
        *,
        max(tp) OVER (PARTITION BY study_id, model_name) - tp AS fn,
        unnest([950, 990, 995]) AS target_permille
    FROM (${run_curve_points})
)
SELECT study_id, model_name, target_permille, cutoff, tp, fp, fn, recall, "precision"
FROM points
WHERE tp > 0 AND 1000 * tp >= target_permille * (tp + fn)
QUALIFY cutoff = max(cutoff) OVER (PARTITION BY study_id, model_name, target_permille)
