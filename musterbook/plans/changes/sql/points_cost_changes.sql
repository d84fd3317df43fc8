WITH inserted AS (
    SELECT datasheet_id, snapshot_id,
           try_cast(regexp_extract(r.line, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS line_no,
           try_cast(regexp_extract(cost, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS points
    FROM raw_unit_lines r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
    WHERE file_name = 'Datasheets_models_cost.csv' AND line_no IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, line_no, snapshot_id)
)
SELECT datasheet_id, line_no AS line, snapshot_id, lag(snapshot_id) OVER deliveries AS previous_snapshot_id,
       lag(points) OVER deliveries AS old_cost, points AS new_cost, points::BIGINT - old_cost AS cost_change
FROM inserted
WHERE points IS NOT NULL
WINDOW deliveries AS (PARTITION BY datasheet_id, line_no ORDER BY snapshot_id)
QUALIFY cost_change <> 0
