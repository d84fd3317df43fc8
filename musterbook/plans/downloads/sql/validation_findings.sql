WITH differences AS (
    SELECT d.file_id, finding, d.column_name, min(coalesce(ordinal, field_no)) AS place
    FROM column_differences d
    LEFT JOIN declared_columns c ON c.file_name = d.file_name AND c.header = d.column_name
    LEFT JOIN header_fields h ON h.file_id = d.file_id AND h.raw_name = d.column_name
    GROUP BY ALL
), of_pieces(file_id, finding, detail) AS (
    SELECT file_id, 'failed', error FROM validate_export_files WHERE NOT success
    UNION ALL
    SELECT file_id, 'no_rows', 'the file holds only a header' FROM validate_export_files WHERE success AND row_count = 0
    UNION ALL
    SELECT file_id, finding || '_columns', to_json(list(column_name ORDER BY place))::VARCHAR
    FROM differences
    GROUP BY file_id, finding
)
SELECT export_id, file_name, file_id, finding, detail FROM of_pieces JOIN export_files USING (file_id)
UNION ALL
SELECT export_id, file_name, NULL, 'failed', 'the export does not have this file'
FROM missing_and_empty_files
WHERE status = 'missing'
