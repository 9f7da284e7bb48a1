-- The cells of each target's chosen column, read as a number and as a verdict term.
SELECT
    mission,
    row_no,
    target,
    source_column,
    cell,
    CASE
        WHEN regexp_full_match(cell, '[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)[\s\v]*', 'i')
            THEN TRY_CAST(regexp_replace(cell, '[\s\v]', '', 'g') AS DOUBLE)
    END AS number,
    upper(regexp_replace(cell, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+\z', '', 'g')) AS term
FROM (${catalog_cells})
JOIN column_map USING (mission)
WHERE column_name = source_column
QUALIFY priority = min(priority) OVER (PARTITION BY mission, target)
