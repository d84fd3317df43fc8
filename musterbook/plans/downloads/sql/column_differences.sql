WITH headers AS (
    SELECT file_id, file_name, list(raw_name) AS raw_names, list(clean_name) AS clean_names
    FROM header_fields
    GROUP BY ALL
), expected AS (
    SELECT file_name, list(header) AS names FROM declared_columns GROUP BY file_name
)
SELECT file_id, header AS column_name, file_name, 'missing' AS finding, 'error' AS severity,
       NOT list_contains(clean_names, header) AS after_cleaning
FROM headers JOIN declared_columns USING (file_name)
WHERE NOT list_contains(raw_names, header)
UNION
SELECT file_id, raw_name, file_name, 'extra', 'warning', clean_name <> '' AND NOT list_contains(names, clean_name)
FROM header_fields JOIN expected USING (file_name)
WHERE NOT list_contains(names, raw_name)
