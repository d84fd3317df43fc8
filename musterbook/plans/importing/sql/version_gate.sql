SELECT s.snapshot_id, s.version, max(e.version) AS stored_version,
       CASE WHEN s.last_update IS NULL THEN 'fail'
            WHEN s.version <= max(e.version) THEN 'skip'
            ELSE 'load'
       END AS decision
FROM snapshot_versions s
LEFT JOIN snapshot_versions e ON e.snapshot_id < s.snapshot_id
GROUP BY s.snapshot_id, s.last_update, s.version
