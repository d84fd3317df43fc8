WITH deliveries AS (SELECT DISTINCT file_name, snapshot_id FROM landed_cells)
SELECT file_name, id, first_seen_in, last_seen_in, count(*) AS deliveries_missed
FROM first_deliveries JOIN deliveries USING (file_name)
WHERE snapshot_id > last_seen_in
GROUP BY ALL
