WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY mission, target, cell) AS copies
    FROM (${chosen_cells})
    WHERE target NOT IN ('object_id', 'source_id_raw', 'label')
)
SELECT
    mission,
    target,
    source_column,
    count(*) FILTER (cell IS NULL) AS null_cells,
    count(*) FILTER (isfinite(number)) AS finite_cells,
    count(*) FILTER (isinf(number)) AS infinite_cells,
    count(cell) - count(number) AS rejected_cells,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    any_value(cell ORDER BY copies DESC, cell) FILTER (number IS NULL) AS top_rejected
FROM cells
GROUP BY mission, target, source_column
