SELECT id, d.name, d.faction_id, d.source_id, d.role, d.virtual, r.snapshot_id, r.row_id, d.inserted_in
FROM load_datasheets d JOIN raw_datasheets r USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY r.snapshot_id DESC, r.row_id DESC) = 1
