SELECT id,
       if(faction_id = '', 'UN', faction_id) AS faction_id,
       name, legend, description,
       coalesce(detachment_id, detachment) AS detachment,
       min(snapshot_id) OVER (PARTITION BY id) AS inserted_in
FROM raw_rules
WHERE id IS NOT NULL AND file_name = 'Detachment_abilities.csv'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, row_id DESC) = 1
