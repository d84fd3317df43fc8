SELECT version AS last_update, min(snapshot_id) AS inserted_in
FROM snapshot_versions
WHERE version IS NOT NULL
GROUP BY version
