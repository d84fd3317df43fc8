SELECT file_name, row_id, column_name, snapshot_id, length(text)::INTEGER AS actual_length, max_length
FROM landed_cells
WHERE length(text) > max_length
