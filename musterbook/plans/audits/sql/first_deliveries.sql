SELECT file_name, value AS id, min(snapshot_id) AS first_seen_in, max(snapshot_id) AS last_seen_in
FROM landed_cells
WHERE column_name = 'id' AND value IS NOT NULL
GROUP BY file_name, value
