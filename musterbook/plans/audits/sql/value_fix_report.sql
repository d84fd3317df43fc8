SELECT snapshot_id, file_name, column_name,
       CASE WHEN text = '' AND value <> '' THEN 'defaulted'
            WHEN text = '' AND value IS NULL THEN 'blank_to_null'
            WHEN text <> '' AND value IS NULL THEN 'unreadable'
            WHEN data_type = 'boolean' AND lower(text) <> value THEN 'forced_false'
       END AS fix,
       count(*) AS row_count, min(text) AS example
FROM landed_cells
WHERE fix IS NOT NULL
GROUP BY ALL
