WITH tested AS (
    SELECT export_id, success, has_issues, row_count, file_size FROM validate_export_files
    UNION ALL
    SELECT export_id, false, false, 0, 0 FROM missing_and_empty_files WHERE status = 'missing'
), first_records AS (
    SELECT export_id, min(file_id) AS file_id, 1 AS row_no, 'last_update' AS column_name
    FROM piece_records
    WHERE file_name = 'Last_update.csv' AND piece_records.row_no = 1
    GROUP BY export_id
)
SELECT export_id, count(*) AS files_tested, count(*) FILTER (success) AS successful,
       count(*) FILTER (NOT success) AS failed, count(*) FILTER (has_issues) AS with_issues,
       sum(row_count)::BIGINT AS total_rows, sum(file_size)::BIGINT AS total_bytes,
       nullif(max(field_value), '') AS last_update,
       CASE WHEN failed > 0 THEN 'fail' WHEN with_issues > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM tested
LEFT JOIN first_records USING (export_id)
LEFT JOIN scan_export_fields USING (file_id, row_no, column_name)
GROUP BY export_id
