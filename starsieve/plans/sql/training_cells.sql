-- Every feature value of the training table as a row.
SELECT *
FROM training_rows UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (row_id, mission, object_id, label)))
)
