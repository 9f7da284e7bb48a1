SELECT
    mission,
    column_name,
    count(*) - count(text) AS blank_cells,
    blank_cells / count(*) AS blank_share,
    blank_share > 0.95 AS too_sparse,
    count(DISTINCT text) = 1 AS single_valued
FROM (SELECT *, if(regexp_matches(cell, '[^\s\v]'), cell, NULL) AS text FROM (${catalog_cells}))
GROUP BY mission, column_name
