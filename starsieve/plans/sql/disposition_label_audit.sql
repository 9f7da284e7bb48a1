SELECT
    mission,
    term,
    label,
    count(*) AS n_rows,
    count(DISTINCT cell) AS spellings,
    count(*) / sum(count(*)) OVER (PARTITION BY mission) AS share
FROM (${chosen_cells})
LEFT JOIN label_terms USING (mission, term)
WHERE target = 'label'
GROUP BY mission, term, label
