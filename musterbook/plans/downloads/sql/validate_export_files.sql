WITH parsed AS (
    SELECT file_id, max(len(header)) AS columns, max(row_no) AS records FROM piece_records GROUP BY file_id
), differences AS (
    SELECT file_id, count(*) FILTER (finding = 'missing') AS missing, count(*) FILTER (finding = 'extra') AS extra
    FROM column_differences
    GROUP BY file_id
)
SELECT file_id, export_id, file_name, records IS NOT NULL AS success,
       CASE WHEN http_status IS NULL THEN 'the server did not answer'
            WHEN http_status >= 400 THEN 'HTTP status ' || http_status
            WHEN NOT success THEN 'the body holds no header'
       END AS error,
       if(success, strlen(content), 0) AS file_size,
       coalesce(parsed.columns, 0)::INTEGER AS column_count,
       coalesce(records, 0) AS row_count,
       coalesce(missing, 0)::INTEGER AS missing_columns,
       coalesce(extra, 0)::INTEGER AS extra_columns,
       success AND (missing_columns + extra_columns > 0 OR row_count = 0) AS has_issues
FROM export_files LEFT JOIN parsed USING (file_id) LEFT JOIN differences USING (file_id)
