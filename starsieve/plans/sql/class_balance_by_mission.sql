WITH labelled AS (${labelled_training_rows})
SELECT
    'both' AS scope,
    mission,
    label,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY mission) AS share
FROM labelled
GROUP BY mission, label
UNION ALL
SELECT 'mission', mission, NULL, count(*), count(*) / sum(count(*)) OVER ()
FROM labelled
GROUP BY mission
UNION ALL
SELECT 'class', NULL, label, count(*), count(*) / sum(count(*)) OVER ()
FROM labelled
GROUP BY label
