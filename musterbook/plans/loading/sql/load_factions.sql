SELECT id, name, link,
       min(snapshot_id) OVER (PARTITION BY id) AS inserted_in
FROM raw_factions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, row_id DESC) = 1
