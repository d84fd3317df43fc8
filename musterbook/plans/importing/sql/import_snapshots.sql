WITH loaded AS (
    SELECT snapshot_id FROM version_gate WHERE decision = 'load'
), admitted AS (
    SELECT * FROM landed_keys SEMI JOIN loaded USING (snapshot_id)
), known AS (
    SELECT file_name, first_key AS id, min(snapshot_id) AS first_seen_in FROM admitted GROUP BY ALL
), faulted AS (
    SELECT k.*,
           CASE WHEN is_child AND d.id IS NULL THEN 'unknown_datasheet'
                WHEN is_child AND target_file IS NOT NULL AND t.id IS NULL THEN 'unknown_target'
                WHEN row_key IS NULL THEN 'null_key'
           END AS fault
    FROM admitted k
    LEFT JOIN known d
           ON d.file_name = 'Datasheets.csv' AND d.id = first_key AND d.first_seen_in <= snapshot_id
    LEFT JOIN known t
           ON t.file_name = target_file AND t.id = target_id AND t.first_seen_in <= snapshot_id
), judged AS (
    SELECT *, coalesce(fault, if(row_id < max(row_id) OVER same_key, 'duplicate', NULL)) AS reason
    FROM faulted
    WINDOW same_key AS (PARTITION BY file_name, snapshot_id, first_key, row_key, fault)
), successors AS (
    SELECT file_name, first_key, snapshot_id,
           lead(snapshot_id) OVER (PARTITION BY file_name, first_key ORDER BY snapshot_id) AS replaced_in
    FROM (SELECT DISTINCT file_name, first_key, snapshot_id FROM admitted)
), lives AS (
    SELECT * FROM judged LEFT JOIN successors USING (file_name, first_key, snapshot_id)
), grid AS (
    SELECT snapshot_id AS now, unnest((SELECT list(file_name) FROM declared_files)) AS file_name FROM loaded
)
SELECT now AS snapshot_id, file_name,
       count(*) FILTER (l.snapshot_id = now) AS rows_read,
       count(*) FILTER (l.snapshot_id = now AND reason LIKE 'unknown%') AS orphans,
       count(*) FILTER (l.snapshot_id = now AND reason = 'null_key') AS null_keys,
       count(*) FILTER (l.snapshot_id = now AND reason = 'duplicate') AS duplicates,
       count(*) FILTER (l.snapshot_id = now AND reason IS NULL) AS rows_loaded,
       count(*) FILTER (reason IS NULL AND is_child AND replaced_in = now) AS rows_deleted,
       count(*) FILTER (reason IS NULL AND l.snapshot_id <= now AND coalesce(replaced_in > now, true)) AS rows_stored
FROM grid LEFT JOIN lives l USING (file_name)
WHERE file_name <> 'Last_update.csv'
GROUP BY now, file_name
