-- Each catalog row's ids and label.
SELECT
    mission,
    row_no,
    coalesce(max(cell) FILTER (target = 'object_id'), 'nan') AS object_id,
    coalesce(max(cell) FILTER (target = 'source_id_raw'), 'nan') AS source_id_raw,
    max(label) FILTER (target = 'label') AS label
FROM (${chosen_cells})
LEFT JOIN label_terms USING (mission, term)
GROUP BY mission, row_no
