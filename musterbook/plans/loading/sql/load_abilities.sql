SELECT id, name, legend,
       if(faction_id = '', 'UN', faction_id) AS faction_id,
       description,
       min(snapshot_id) OVER (PARTITION BY id) AS inserted_in
FROM raw_rules
WHERE id IS NOT NULL AND file_name = 'Abilities.csv'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, row_id DESC) = 1
