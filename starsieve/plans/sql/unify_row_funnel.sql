WITH marked AS (
    SELECT
        *,
        min(row_no) FILTER (label IS NOT NULL) OVER (PARTITION BY mission, object_id) AS kept_row_no
    FROM (${catalog_verdicts})
)
SELECT
    mission,
    count(*) AS rows_read,
    count(*) FILTER (label IS NULL) AS unlabelled,
    count(label) FILTER (row_no > kept_row_no) AS repeated,
    count(*) FILTER (row_no = kept_row_no AND label = 1) AS kept_positive,
    count(*) FILTER (row_no = kept_row_no AND label = 0) AS kept_negative,
    count(DISTINCT object_id) FILTER (kept_row_no IS NULL) AS objects_lost
FROM marked
GROUP BY mission
