SELECT snapshot_id, file_name, column_name, count(*) AS rows_checked,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (value = '') AS blank_values
FROM landed_cells
WHERE required
GROUP BY ALL
