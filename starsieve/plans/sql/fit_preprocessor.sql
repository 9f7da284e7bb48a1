WITH usable AS (
    SELECT feature, if(label IN ('1', '1.0', '0', '0.0') AND isfinite(value), value, NULL) AS value
    FROM (${training_cells})
),
summaries AS (
    SELECT
        feature,
        count(value) AS n_finite,
        n_finite > 0 AS kept,
        avg(value) AS mean_value,
        median(value) AS median_value,
        any_value(value ORDER BY copies DESC, value) AS most_frequent_value
    FROM (SELECT *, count(*) OVER (PARTITION BY feature, value) AS copies FROM usable)
    GROUP BY feature
)
SELECT
    feature,
    n_finite,
    kept,
    if(kept, row_number() OVER (PARTITION BY kept ORDER BY ordinal) - 1, NULL)::INTEGER AS slot,
    mean_value,
    median_value,
    most_frequent_value
FROM summaries
JOIN feature_specs ON target = feature
