WITH unfolded AS (
    SELECT *, max(row_id) OVER (PARTITION BY snapshot_id, file_name, id) AS kept_row_id
    FROM raw_rules
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name, row_id, snapshot_id, id))))
    WHERE id IS NOT NULL
)
SELECT lost.row_id, lost.column_name, lost.snapshot_id, lost.file_name, lost.id, lost.kept_row_id,
       lost.text AS lost_value, kept.text AS kept_value
FROM unfolded lost
JOIN unfolded kept ON kept.row_id = lost.kept_row_id AND kept.column_name = lost.column_name
WHERE lost.text IS DISTINCT FROM kept.text
