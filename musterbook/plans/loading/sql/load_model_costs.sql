WITH newest AS (
    SELECT r.datasheet_id,
           try_cast(regexp_extract(line, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS line,
           description, cost, r.snapshot_id, r.row_id
    FROM raw_unit_lines r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
    WHERE r.file_name = 'Datasheets_models_cost.csv'
    QUALIFY r.snapshot_id = max(r.snapshot_id) OVER (PARTITION BY r.datasheet_id)
)
SELECT * EXCLUDE (snapshot_id, row_id), snapshot_id AS inserted_in
FROM newest n
WHERE line IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, line)
