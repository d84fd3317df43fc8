-- One row per landed row: its key as text (null if any part is), and the ids that it points to.
SELECT file_name, snapshot_id, row_id,
       starts_with(file_name, 'Datasheets_') AS is_child,
       if(bool_or(in_key AND value IS NULL), NULL,
          string_agg(value, '|' ORDER BY ordinal) FILTER (in_key)) AS row_key,
       max(value) FILTER (ordinal = 1) AS first_key,
       max(refers_to) FILTER (ordinal > 1 AND (required OR value IS NOT NULL)) AS target_file,
       max(value) FILTER (ordinal > 1 AND refers_to IS NOT NULL) AS target_id
FROM landed_cells
GROUP BY file_name, snapshot_id, row_id
