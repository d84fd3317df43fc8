WITH newest AS (
    SELECT r.datasheet_id,
           target_id AS detachment_ability_id,
           r.snapshot_id, r.row_id
    FROM raw_links r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
    WHERE r.file_name = 'Datasheets_detachment_abilities.csv'
    QUALIFY r.snapshot_id = max(r.snapshot_id) OVER (PARTITION BY r.datasheet_id)
)
SELECT * EXCLUDE (snapshot_id, row_id), snapshot_id AS inserted_in
FROM newest n
WHERE EXISTS (SELECT 1 FROM load_detachment_abilities p
              WHERE p.id = n.detachment_ability_id AND p.inserted_in <= n.snapshot_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, detachment_ability_id)
