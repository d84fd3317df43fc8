WITH named AS (
    SELECT file_id, clean_name, max(field_no) AS field_no FROM header_fields WHERE clean_name <> '' GROUP BY ALL
)
SELECT file_id, row_no, clean_name AS column_name, fields[field_no] AS field_value
FROM piece_records JOIN named USING (file_id)
WHERE row_no > 0
