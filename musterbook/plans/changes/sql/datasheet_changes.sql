WITH last_rows AS (
    SELECT id, max(row_id) AS row_id FROM raw_datasheets WHERE id IS NOT NULL GROUP BY id, snapshot_id
), compared AS (
    SELECT snapshot_id, id, column_name, ordinal,
           row_number() OVER deliveries = 1 AS is_new,
           value IS DISTINCT FROM lag(value) OVER deliveries AS differs
    FROM landed_cells JOIN last_rows USING (row_id)
    WHERE file_name = 'Datasheets.csv'
    WINDOW deliveries AS (PARTITION BY id, column_name ORDER BY snapshot_id)
)
SELECT snapshot_id, id, if(is_new, 'insert', 'update') AS change_type,
       string_agg(column_name, ',' ORDER BY ordinal) FILTER (NOT is_new) AS changed_columns
FROM compared
WHERE is_new OR differs
GROUP BY ALL
