SELECT
    mission,
    feature,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
    count(*) FILTER (isinf(value)) AS n_infinite,
    n_missing / n_rows AS missing_rate,
    row_number() OVER (PARTITION BY mission ORDER BY n_missing DESC, feature)::INTEGER AS place
FROM (${training_cells})
GROUP BY mission, feature
