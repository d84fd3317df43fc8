SELECT snapshot_id, file_name, row_key, count(*) AS copies, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM landed_keys
WHERE row_key IS NOT NULL
GROUP BY snapshot_id, file_name, first_key, row_key
HAVING count(*) > 1
