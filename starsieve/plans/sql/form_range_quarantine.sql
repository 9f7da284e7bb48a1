WITH fields AS (
    SELECT
        entry_id,
        target,
        ordinal,
        TRY_CAST(
            regexp_extract(
                text, '^[\s\v\pZ\x{FEFF}]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity))', 1
            ) AS DOUBLE
        ) AS number,
        coalesce(number, 0) < form_min AS below,
        coalesce(number, 0) > form_max AS above
    FROM form_entries UNPIVOT INCLUDE NULLS (
        text FOR target IN (COLUMNS(* EXCLUDE (entry_id, submitted_at, model_name, threshold)))
    )
    JOIN feature_specs USING (target)
)
SELECT
    entry_id,
    count(*) FILTER (number IS NULL)::INTEGER AS n_zeroed,
    count(*) FILTER (below)::INTEGER AS n_below,
    count(*) FILTER (above)::INTEGER AS n_above,
    coalesce(string_agg(target, ',' ORDER BY ordinal) FILTER (below OR above), '') AS violations,
    n_below + n_above = 0 AS clean
FROM fields
GROUP BY entry_id
