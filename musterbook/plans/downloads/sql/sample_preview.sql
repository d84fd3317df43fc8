SELECT file_id, file_name, row_no::INTEGER AS row_no, field_no, raw_name AS column_name,
       if(length(fields[field_no]) > 50, left(fields[field_no], 47) || '...', fields[field_no]) AS preview
FROM piece_records JOIN header_fields USING (file_id, file_name)
WHERE row_no BETWEEN 1 AND 3
