WITH delivered AS (
    SELECT file_id, row_no, export_id, map(list(column_name), list(field_value)) AS sent
    FROM scan_export_fields
    JOIN export_files USING (file_id)
    ANTI JOIN (SELECT * FROM ragged_records WHERE kind = 'long') USING (file_id, row_no)
    WHERE file_name = 'Datasheets_wargear.csv'
    GROUP BY ALL
)
SELECT file_id, row_no, export_id, sent['datasheet_id'] AS datasheet_id,
       try_cast(regexp_extract(sent['line'], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS line,
       try_cast(regexp_extract(sent['line_in_wargear'], '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
           AS line_in_wargear,
       sent['dice'] AS dice, sent['name'] AS name, sent['description'] AS description,
       sent['range'] AS range, sent['type'] AS type,
       sent['A'] AS a, sent['BS_WS'] AS bs_ws, sent['S'] AS s, sent['AP'] AS ap, sent['D'] AS d
FROM delivered
