WITH newest AS (
    SELECT r.datasheet_id,
           try_cast(regexp_extract(line, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS line,
           nullif(ability_id, '') AS ability_id,
           model, name, description, type, parameter, r.snapshot_id, r.row_id
    FROM raw_unit_abilities r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
    QUALIFY r.snapshot_id = max(r.snapshot_id) OVER (PARTITION BY r.datasheet_id)
)
SELECT * EXCLUDE (snapshot_id, row_id), snapshot_id AS inserted_in
FROM newest n
WHERE line IS NOT NULL
  AND (ability_id IS NULL
       OR EXISTS (SELECT 1 FROM load_abilities p WHERE p.id = n.ability_id AND p.inserted_in <= n.snapshot_id))
QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, line)
