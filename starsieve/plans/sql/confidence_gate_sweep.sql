WITH gated AS (
    SELECT *, 100 * greatest(score, 1 - score) >= threshold AS passes
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold FROM (${scored_predictions}))
)
SELECT
    model_name,
    threshold,
    count(*) FILTER (NOT passes) AS uncertain,
    count(*) FILTER (passes AND score > 0.5) AS called_confirmed,
    count(*) FILTER (passes AND score <= 0.5) AS called_false_positive,
    avg(passes::INTEGER) AS coverage,
    avg(((score > 0.5) = (label = 1))::INTEGER) FILTER (passes) AS accuracy
FROM gated
GROUP BY model_name, threshold
