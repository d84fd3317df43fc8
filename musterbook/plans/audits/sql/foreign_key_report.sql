SELECT c.snapshot_id, c.file_name, c.column_name, c.refers_to AS parent_file,
       count(c.value) AS rows_checked,
       count(c.value) FILTER (p.id IS NULL) AS orphan_rows,
       count(DISTINCT c.value) FILTER (p.id IS NULL) AS orphan_values
FROM landed_cells c
LEFT JOIN first_deliveries p ON p.file_name = c.refers_to AND p.id = c.value AND p.first_seen_in <= c.snapshot_id
WHERE c.refers_to IS NOT NULL
GROUP BY ALL
