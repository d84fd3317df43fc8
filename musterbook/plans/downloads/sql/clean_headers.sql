WITH renamed AS (
    SELECT *, CASE WHEN clean_name = 'detachment_id' THEN 'detachment'
                   WHEN file_name = 'Datasheets_leader.csv' AND clean_name = 'leader_id' THEN 'datasheet_id'
                   WHEN clean_name = 'attached_id' THEN 'attached_datasheet_id'
                   ELSE clean_name
              END AS header
    FROM header_fields
)
SELECT file_id, field_no, raw_name, nullif(r.clean_name, '') AS clean_name,
       if(row_number() OVER claims = 1, column_name, NULL) AS target_column
FROM renamed r LEFT JOIN declared_columns USING (file_name, header)
WINDOW claims AS (PARTITION BY file_id, header ORDER BY r.clean_name = header, field_no DESC)
