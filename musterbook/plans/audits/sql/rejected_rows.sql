WITH faulted AS (
    SELECT k.*,
           CASE WHEN is_child AND d.id IS NULL THEN 'unknown_datasheet'
                WHEN is_child AND target_file IS NOT NULL AND t.id IS NULL THEN 'unknown_target'
                WHEN row_key IS NULL THEN 'null_key'
           END AS fault
    FROM landed_keys k
    LEFT JOIN first_deliveries d
           ON d.file_name = 'Datasheets.csv' AND d.id = first_key AND d.first_seen_in <= snapshot_id
    LEFT JOIN first_deliveries t
           ON t.file_name = target_file AND t.id = target_id AND t.first_seen_in <= snapshot_id
), judged AS (
    SELECT *, coalesce(fault, if(row_id < max(row_id) OVER same_key, 'duplicate', NULL)) AS reason
    FROM faulted
    WINDOW same_key AS (PARTITION BY file_name, snapshot_id, first_key, row_key, fault)
)
SELECT file_name, row_id, snapshot_id, reason FROM judged WHERE reason IS NOT NULL
