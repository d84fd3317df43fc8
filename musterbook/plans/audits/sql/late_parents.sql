SELECT c.text AS datasheet_id, count(*) AS rows_skipped, count(DISTINCT c.file_name) AS file_count,
       min(c.snapshot_id) AS first_skipped_in, d.inserted_in AS parent_arrived_in
FROM landed_cells c
LEFT JOIN load_datasheets d ON d.id = c.text
WHERE c.column_name = 'datasheet_id' AND c.text IS NOT NULL AND (d.id IS NULL OR d.inserted_in > c.snapshot_id)
GROUP BY ALL
