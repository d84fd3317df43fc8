SELECT file_id, row_no, file_name, if(len(fields) > len(header), 'long', 'short') AS kind,
       len(header)::INTEGER AS header_fields, len(fields)::INTEGER AS record_fields, fields[1] AS first_field
FROM piece_records
WHERE len(fields) <> len(header)
