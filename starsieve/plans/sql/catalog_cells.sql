-- Every cell of the three catalogs as a row.
SELECT 'KEPLER' AS mission, *
FROM kepler_catalog UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'K2', *
FROM k2_catalog UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'TESS', *
FROM tess_catalog UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
