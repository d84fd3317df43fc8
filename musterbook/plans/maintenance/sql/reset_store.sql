SELECT * EXCLUDE (header), 0::BIGINT AS row_count FROM declared_columns
UNION ALL
SELECT file_name, 'date_imported', max(ordinal) + 1, 'timestamp_ntz', false, false, NULL, NULL, 0
FROM declared_columns
GROUP BY file_name
